-- Monthly verdict counts.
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
), v AS (
  SELECT call_date, kpi1_total_incoming AS n, kpi2_dropped_cdr AS d, kpi3_english AS a, kpi4_french AS b, kpi5_ai AS c,
         queue_offered_total AS s, coalesce(reconciliation_drift_pct, 0.0) AS drift,
         (queue_offered_total > kpi1_total_incoming) AS q_over, (kpi2_dropped_cdr > kpi1_total_incoming) AS d_over
  FROM board
), judged AS (
  SELECT call_date, NOT (q_over OR d_over) AS invariant_pass, drift AS drift_pct,
         CASE WHEN q_over OR d_over THEN 'failed' WHEN drift > 2.0 THEN 'review_required' ELSE 'clean' END AS drift_status,
         CASE WHEN q_over AND d_over THEN format('queue_sum({}+{}+{}={}) > total_incoming({})', a, b, c, s, n) || '; ' || format('dropped({}) > total_incoming({})', d, n)
              WHEN q_over THEN format('queue_sum({}+{}+{}={}) > total_incoming({})', a, b, c, s, n)
              WHEN d_over THEN format('dropped({}) > total_incoming({})', d, n) END AS evidence
  FROM v
), span AS (
  SELECT CAST(unnest(generate_series(min(lo), max(hi), INTERVAL 1 DAY)) AS DATE) AS call_date FROM (
    SELECT min(CAST(start_time AS DATE)) lo, max(CAST(start_time AS DATE)) hi FROM raw_cdrs
    UNION ALL SELECT min(CAST(interval_ts AS DATE)), max(CAST(interval_ts AS DATE)) FROM raw_queue_splits
    UNION ALL SELECT min(date_start), max(date_end) FROM raw_queue_stats
    UNION ALL SELECT min(call_date), max(call_date) FROM validation_days
    UNION ALL SELECT min(target_date), max(target_date) FROM api_landing)
), vd AS (
  SELECT r.call_date, j.call_date IS NOT NULL AS has_data,
         coalesce(j.invariant_pass, false) AS invariant_pass, j.drift_pct,
         coalesce(j.drift_status, 'failed') AS drift_status, j.evidence,
         CASE WHEN j.call_date IS NULL THEN 'fail' END AS final_decision
  FROM span r LEFT JOIN judged j ON r.call_date = j.call_date
)
SELECT CAST(date_trunc('month', call_date) AS DATE) AS month,
  count(*) FILTER (WHERE drift_status = 'clean') AS clean_days, count(*) FILTER (WHERE drift_status = 'review_required') AS review_days,
  count(*) FILTER (WHERE has_data AND drift_status = 'failed') AS failed_days, count(*) FILTER (WHERE NOT has_data) AS no_data_days,
  round(avg(drift_pct) FILTER (WHERE has_data) * 100) / 100 AS mean_drift_pct FROM vd GROUP BY 1
