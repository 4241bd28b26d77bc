-- KPI 1 and CDR-side KPI 2 per call date.
SELECT CAST(start_time AS DATE) AS call_date,
       count(*) AS kpi1_total_incoming,
       count(*) FILTER (WHERE answer_time IS NULL AND duration = 0) AS kpi2_dropped_cdr
FROM raw_cdrs
WHERE to_id IN ('15555550100', '5555550100')
GROUP BY 1
