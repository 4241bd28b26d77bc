-- Day-grain queue volume per date and label.
SELECT CAST(interval_ts AS DATE) AS call_date, queue_label, CAST(sum(volume) AS BIGINT) AS calls_offered
FROM raw_queue_splits
WHERE period_type = 'day'
GROUP BY 1, 2
