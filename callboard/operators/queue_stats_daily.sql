-- One-day queue statistics rows.
SELECT date_start AS call_date, queue_id, queue_label, abandoned_calls, average_talk_time
FROM raw_queue_stats
WHERE date_start = date_end
