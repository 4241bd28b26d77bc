-- Average daily queue volume per month and weekday.
WITH t AS (
  SELECT CAST(interval_ts AS DATE) AS call_date, sum(volume) AS volume
  FROM raw_queue_splits WHERE period_type = 'day' GROUP BY 1
)
SELECT CAST(date_trunc('month', call_date) AS DATE) AS month,
       dayname(call_date) AS weekday_name,
       CAST(dayofweek(call_date) AS INTEGER) AS weekday_num,
       round(CAST(sum(volume) AS DOUBLE) / count(DISTINCT call_date) * 10) / 10 AS avg_calls
FROM t
GROUP BY 1, 2, 3
