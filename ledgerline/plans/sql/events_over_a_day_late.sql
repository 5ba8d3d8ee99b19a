-- Events that arrived more than 24 hours after they happened.
-- DuckDB over tables registered as views under their own names.
WITH events AS (SELECT DISTINCT * FROM purchase_events)
SELECT event_id, store_id, ts, ingest_ts, (epoch_us(ingest_ts) - epoch_us(ts)) // 1000000 AS delay_seconds
FROM events WHERE epoch_us(ingest_ts) - epoch_us(ts) > 86400000000
