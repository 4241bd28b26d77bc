-- Day-grain queue volume per date over all labels.
SELECT CAST(interval_ts AS DATE) AS call_date, CAST(sum(volume) AS BIGINT) AS volume
FROM raw_queue_splits
WHERE period_type = 'day'
GROUP BY 1
