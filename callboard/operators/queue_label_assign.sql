-- Splits relabelled from the queue map; unmapped queues dropped.
SELECT s.queue_id, c.queue_label, s.interval_ts, s.volume, s.period_type, s.ingested_at
FROM raw_queue_splits s JOIN queue_config c ON s.queue_id = c.queue_id
