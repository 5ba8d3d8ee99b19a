-- The ten items with most units per store, ties by item.
-- DuckDB over tables registered as views under their own names.
WITH events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
units AS (SELECT store_id, item, CAST(sum(qty) AS BIGINT) AS units FROM purchases GROUP BY 1, 2),
ranked AS (SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, item ASC) AS INTEGER) AS rank, item, units FROM units)
SELECT CAST(store_id AS INTEGER) AS store_id, rank, item, units AS units_estimate FROM ranked WHERE rank <= 10
