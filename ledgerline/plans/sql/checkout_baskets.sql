-- One basket per checkout with its store, first day and items.
-- DuckDB over tables registered as views under their own names.
WITH events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
checkout AS (
  SELECT basket_id, CAST(min(store_id) AS INTEGER) AS store_id, CAST(min(ts) AS DATE) AS day,
         list_sort(list_distinct(list(item))) AS items
  FROM purchases GROUP BY basket_id)
SELECT basket_id, store_id, day, items, array_to_string(items, ' ') AS value FROM checkout
