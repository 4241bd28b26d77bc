-- Monitored calls with abandonment flag and time parts.
SELECT cdr_id, to_id, start_time, answer_time, end_time, duration, caller_name, user_extension,
       coalesce(answer_time IS NULL AND duration = 0, false) AS is_abandoned,
       CAST(hour(start_time) AS INTEGER) AS call_hour,
       CAST(start_time AS DATE) AS call_date,
       CAST(dayofweek(start_time) AS INTEGER) AS day_of_week,
       dayname(start_time) AS day_name
FROM raw_cdrs
WHERE to_id IN ('15555550100', '5555550100')
