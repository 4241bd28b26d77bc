-- Answered monitored calls per date and hour with mean duration in minutes.
SELECT CAST(start_time AS DATE) AS call_date,
       CAST(hour(start_time) AS INTEGER) AS call_hour,
       count(*) AS call_count,
       round(avg(duration) / 60.0 * 100) / 100 AS avg_duration_min
FROM raw_cdrs
WHERE to_id IN ('15555550100', '5555550100') AND answer_time IS NOT NULL
GROUP BY 1, 2
