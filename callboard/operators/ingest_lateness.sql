-- Late and off-batch stored call rows per call date.
SELECT CAST(start_time AS DATE) AS call_date,
       count(*) AS "rows",
       count(*) FILTER (WHERE ingested_at >= CAST(CAST(start_time AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       count(*) FILTER (WHERE ingestion_batch IS NULL
                          OR ingestion_batch IS DISTINCT FROM 'daily-' || strftime(CAST(start_time AS DATE), '%Y-%m-%d')) AS off_batch_rows,
       count(DISTINCT ingestion_batch) AS batches,
       max(ingested_at) AS last_ingested_at
FROM raw_cdrs
GROUP BY 1
