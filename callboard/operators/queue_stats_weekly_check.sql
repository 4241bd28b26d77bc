-- Multi-day statistics rows against the sum of their one-day rows.
WITH w AS (SELECT * FROM raw_queue_stats WHERE date_start < date_end),
d AS (SELECT * FROM raw_queue_stats WHERE date_start = date_end),
s AS (
  SELECT w.queue_id, w.date_start, w.date_end, count(d.queue_id) AS days_covered,
         CAST(sum(d.calls_offered) AS BIGINT) AS daily_offered,
         CAST(sum(d.calls_handled) AS BIGINT) AS daily_handled,
         CAST(sum(d.abandoned_calls) AS BIGINT) AS daily_abandoned
  FROM w JOIN d ON d.queue_id = w.queue_id AND d.date_start BETWEEN w.date_start AND w.date_end
  GROUP BY 1, 2, 3
)
SELECT w.queue_id, w.queue_label, w.date_start, w.date_end,
       CAST(w.date_end - w.date_start + 1 AS BIGINT) AS days_in_range,
       CAST(coalesce(s.days_covered, 0) AS BIGINT) AS days_covered,
       CAST(w.calls_offered AS BIGINT) AS weekly_offered, s.daily_offered,
       CAST(w.calls_handled AS BIGINT) AS weekly_handled, s.daily_handled,
       CAST(w.abandoned_calls AS BIGINT) AS weekly_abandoned, s.daily_abandoned,
       (CAST(w.calls_offered AS BIGINT) IS NOT DISTINCT FROM s.daily_offered
        AND CAST(w.calls_handled AS BIGINT) IS NOT DISTINCT FROM s.daily_handled
        AND CAST(w.abandoned_calls AS BIGINT) IS NOT DISTINCT FROM s.daily_abandoned
        AND coalesce(s.days_covered, 0) = w.date_end - w.date_start + 1) AS consistent
FROM w LEFT JOIN s ON s.queue_id = w.queue_id AND s.date_start = w.date_start AND s.date_end = w.date_end
