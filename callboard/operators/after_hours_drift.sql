-- Business and after-hours split of each board day.
WITH board AS (
  WITH ct AS (
    SELECT CAST(start_time AS DATE) AS call_date, count(*) AS n,
           count(*) FILTER (WHERE answer_time IS NULL AND duration = 0) AS d,
           count(*) FILTER (WHERE strftime(start_time, '%H:%M:%S') BETWEEN '08:00:00' AND '16:59:59') AS bh
    FROM raw_cdrs WHERE to_id IN ('15555550100', '5555550100') GROUP BY 1
  ), qp AS (
    SELECT CAST(interval_ts AS DATE) AS call_date,
           coalesce(sum(volume) FILTER (WHERE queue_label = 'english'), 0) AS en,
           coalesce(sum(volume) FILTER (WHERE queue_label = 'french'), 0) AS fr,
           coalesce(sum(volume) FILTER (WHERE queue_label = 'ai'), 0) AS ai
    FROM raw_queue_splits WHERE period_type = 'day' GROUP BY 1
  ), sp AS (
    SELECT date_start AS call_date, sum(abandoned_calls) AS qa,
           max(average_talk_time) FILTER (WHERE queue_label = 'english') AS ten,
           max(average_talk_time) FILTER (WHERE queue_label = 'french') AS tfr,
           max(average_talk_time) FILTER (WHERE queue_label = 'ai') AS tai
    FROM raw_queue_stats WHERE date_start = date_end GROUP BY 1
  ), j AS (
    SELECT ct.call_date, n, d, bh, coalesce(qa, 0) AS qa,
           coalesce(en, 0) AS en, coalesce(fr, 0) AS fr, coalesce(ai, 0) AS ai,
           coalesce(ten, 0) AS ten, coalesce(tfr, 0) AS tfr, coalesce(tai, 0) AS tai
    FROM ct LEFT JOIN qp ON ct.call_date = qp.call_date LEFT JOIN sp ON ct.call_date = sp.call_date
  )
  SELECT call_date,
         CAST(n AS BIGINT) AS kpi1_total_incoming,
         CAST(d AS BIGINT) AS kpi2_dropped_cdr,
         CAST(qa AS BIGINT) AS kpi2_dropped_queue,
         CAST(en AS BIGINT) AS kpi3_english,
         CAST(fr AS BIGINT) AS kpi4_french,
         CAST(ai AS BIGINT) AS kpi5_ai,
         round(CAST(d AS DOUBLE) * 100 / n * 100) / 100 AS kpi6_pct_dropped,
         round(CAST(en AS DOUBLE) * 100 / n * 100) / 100 AS kpi7_pct_english,
         round(CAST(fr AS DOUBLE) * 100 / n * 100) / 100 AS kpi7_pct_french,
         round(CAST(ai AS DOUBLE) * 100 / n * 100) / 100 AS kpi7_pct_ai,
         round(CAST(ten AS DOUBLE) / 60 * 100) / 100 AS kpi8_avg_min_english,
         round(CAST(tfr AS DOUBLE) / 60 * 100) / 100 AS kpi8_avg_min_french,
         round(CAST(tai AS DOUBLE) / 60 * 100) / 100 AS kpi8_avg_min_ai,
         CAST(en + fr + ai AS BIGINT) AS queue_offered_total,
         round(CAST(abs(n - (en + fr + ai)) AS DOUBLE) * 100 / n * 100) / 100 AS reconciliation_drift_pct,
         CAST(bh AS BIGINT) AS business_calls
  FROM j
)
SELECT call_date, kpi1_total_incoming, business_calls, kpi1_total_incoming - business_calls AS after_hours_calls, queue_offered_total, reconciliation_drift_pct,
  round(CAST(abs(business_calls - queue_offered_total) AS DOUBLE) * 100 / nullif(business_calls, 0) * 100) / 100 AS business_drift_pct FROM board
