-- Units and events per store, event hour and item, arrivals over 24 hours late left out.
-- DuckDB over tables registered as views under their own names.
WITH events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0)
SELECT store_id, date_trunc('hour', ts) AS window_start, item, CAST(sum(qty) AS BIGINT) AS units, count(*) AS events
FROM purchases WHERE epoch_us(ingest_ts) - epoch_us(ts) <= 86400000000
GROUP BY 1, 2, 3
