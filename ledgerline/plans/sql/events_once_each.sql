-- One row per purchase event id.
-- DuckDB over tables registered as views under their own names.
SELECT DISTINCT event_id, basket_id, store_id, customer_id, channel, ts, ingest_ts, item, qty, unit_price
FROM purchase_events
