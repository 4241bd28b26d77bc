-- English, French and AI queue volume per date, 0 when absent.
WITH qd AS (
  SELECT CAST(interval_ts AS DATE) AS call_date, queue_label, sum(volume) AS v
  FROM raw_queue_splits WHERE period_type = 'day' GROUP BY 1, 2
)
SELECT call_date,
       CAST(coalesce(sum(v) FILTER (WHERE queue_label = 'english'), 0) AS BIGINT) AS kpi3_english,
       CAST(coalesce(sum(v) FILTER (WHERE queue_label = 'french'), 0) AS BIGINT) AS kpi4_french,
       CAST(coalesce(sum(v) FILTER (WHERE queue_label = 'ai'), 0) AS BIGINT) AS kpi5_ai
FROM qd GROUP BY 1
