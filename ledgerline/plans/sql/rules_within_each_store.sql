-- Rules at support 0.2 and confidence 0.6 mined within each store.
-- DuckDB over tables registered as views under their own names.
WITH RECURSIVE events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
checkout AS (
  SELECT basket_id, CAST(min(store_id) AS INTEGER) AS store_id, CAST(min(ts) AS DATE) AS day,
         list_sort(list_distinct(list(item))) AS items
  FROM purchases GROUP BY basket_id),
src AS (SELECT row_number() OVER () AS rid, store_id, items FROM checkout),
sizes AS (SELECT store_id, count(*) AS n, ceil(CAST(0.2 AS DOUBLE) * count(*)) AS t FROM src GROUP BY store_id),
occurrences AS (SELECT rid, store_id, unnest(items) AS item FROM src),
singles AS (
  SELECT o.store_id, o.item FROM occurrences o JOIN sizes s USING (store_id)
  GROUP BY o.store_id, o.item, s.t HAVING count(*) >= s.t),
frequent_occurrences AS (SELECT rid, store_id, item FROM occurrences SEMI JOIN singles USING (store_id, item)),
found(rid, store_id, items, last_item) AS (
  SELECT rid, store_id, [item], item FROM frequent_occurrences
  UNION ALL
  SELECT rid, store_id, items, last_item FROM (
    SELECT f.rid, f.store_id, list_append(f.items, x.item) AS items, x.item AS last_item,
           count(*) OVER (PARTITION BY f.store_id, list_append(f.items, x.item)) AS c
    FROM found f JOIN frequent_occurrences x ON x.rid = f.rid AND x.item > f.last_item) z
  JOIN sizes s USING (store_id)
  WHERE z.c >= s.t),
itemsets AS (SELECT store_id, items, count(*) AS freq FROM found GROUP BY store_id, items),
candidates AS (
  SELECT store_id, items AS whole, freq AS freq_whole, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT c.store_id, list_filter(c.whole, lambda v: v <> c.y) AS antecedent, [c.y] AS consequent,
         CAST(c.freq_whole AS DOUBLE) / a.freq AS confidence
  FROM candidates c
  JOIN itemsets a ON a.store_id = c.store_id AND a.items = list_filter(c.whole, lambda v: v <> c.y))
SELECT store_id, antecedent, consequent, confidence FROM rules WHERE confidence >= CAST(0.6 AS DOUBLE)
