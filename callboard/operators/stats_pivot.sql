-- Queue abandons over all labels and the largest talk time per label, per date.
SELECT date_start AS call_date,
       CAST(sum(abandoned_calls) AS BIGINT) AS kpi2_dropped_queue,
       max(average_talk_time) FILTER (WHERE queue_label = 'english') AS kpi8_talk_english_sec,
       max(average_talk_time) FILTER (WHERE queue_label = 'french') AS kpi8_talk_french_sec,
       max(average_talk_time) FILTER (WHERE queue_label = 'ai') AS kpi8_talk_ai_sec
FROM raw_queue_stats
WHERE date_start = date_end
GROUP BY 1
