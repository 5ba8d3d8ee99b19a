-- Items per loyalty customer, month and four-day bucket.
-- DuckDB over tables registered as views under their own names.
WITH events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
buckets AS (
  SELECT customer_id, CAST(month(ts) AS INTEGER) AS month, CAST((day(ts) - 1) // 4 AS INTEGER) AS bucket,
         list_sort(list_distinct(list(item))) AS items
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT customer_id, month, bucket, items FROM buckets
