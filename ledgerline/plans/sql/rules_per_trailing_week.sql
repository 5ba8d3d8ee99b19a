-- Rules at support 0.3 and confidence 0.6 over each trailing seven days of baskets.
-- DuckDB over tables registered as views under their own names.
WITH RECURSIVE events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
checkout AS (
  SELECT basket_id, CAST(min(store_id) AS INTEGER) AS store_id, CAST(min(ts) AS DATE) AS day,
         list_sort(list_distinct(list(item))) AS items
  FROM purchases GROUP BY basket_id),
span AS (SELECT min(day) + 6 AS first_end, max(day) AS last_end FROM checkout),
src AS (
  SELECT row_number() OVER () AS rid, w.window_end, c.items
  FROM checkout c,
       (SELECT CAST(unnest(generate_series(first_end, last_end, INTERVAL 1 DAY)) AS DATE) AS window_end FROM span) w
  WHERE c.day BETWEEN w.window_end - 6 AND w.window_end),
sizes AS (SELECT window_end, count(*) AS n, ceil(CAST(0.3 AS DOUBLE) * count(*)) AS t FROM src GROUP BY window_end),
occurrences AS (SELECT rid, window_end, unnest(items) AS item FROM src),
singles AS (
  SELECT o.window_end, o.item FROM occurrences o JOIN sizes s USING (window_end)
  GROUP BY o.window_end, o.item, s.t HAVING count(*) >= s.t),
frequent_occurrences AS (SELECT rid, window_end, item FROM occurrences SEMI JOIN singles USING (window_end, item)),
found(rid, window_end, items, last_item) AS (
  SELECT rid, window_end, [item], item FROM frequent_occurrences
  UNION ALL
  SELECT rid, window_end, items, last_item FROM (
    SELECT f.rid, f.window_end, list_append(f.items, x.item) AS items, x.item AS last_item,
           count(*) OVER (PARTITION BY f.window_end, list_append(f.items, x.item)) AS c
    FROM found f JOIN frequent_occurrences x ON x.rid = f.rid AND x.item > f.last_item) z
  JOIN sizes s USING (window_end)
  WHERE z.c >= s.t),
itemsets AS (SELECT window_end, items, count(*) AS freq FROM found GROUP BY window_end, items),
candidates AS (
  SELECT window_end, items AS whole, freq AS freq_whole, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT c.window_end, list_filter(c.whole, lambda v: v <> c.y) AS antecedent, [c.y] AS consequent,
         CAST(c.freq_whole AS DOUBLE) / a.freq AS confidence
  FROM candidates c
  JOIN itemsets a ON a.window_end = c.window_end AND a.items = list_filter(c.whole, lambda v: v <> c.y))
SELECT window_end, antecedent, consequent, confidence FROM rules WHERE confidence >= CAST(0.6 AS DOUBLE)
