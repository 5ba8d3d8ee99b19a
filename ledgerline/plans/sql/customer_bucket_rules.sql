-- Rules at support 0.5 and confidence 0.5 over customer four-day baskets.
-- DuckDB over tables registered as views under their own names.
WITH RECURSIVE events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
buckets AS (
  SELECT customer_id, CAST(month(ts) AS INTEGER) AS month, CAST((day(ts) - 1) // 4 AS INTEGER) AS bucket,
         list_sort(list_distinct(list(item))) AS items
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3),
src AS (SELECT row_number() OVER () AS rid, 0 AS g, items FROM buckets),
sizes AS (SELECT g, count(*) AS n, ceil(CAST(0.5 AS DOUBLE) * count(*)) AS t FROM src GROUP BY g),
occurrences AS (SELECT rid, g, unnest(items) AS item FROM src),
singles AS (
  SELECT o.g, o.item FROM occurrences o JOIN sizes s USING (g)
  GROUP BY o.g, o.item, s.t HAVING count(*) >= s.t),
frequent_occurrences AS (SELECT rid, g, item FROM occurrences SEMI JOIN singles USING (g, item)),
found(rid, g, items, last_item) AS (
  SELECT rid, g, [item], item FROM frequent_occurrences
  UNION ALL
  SELECT rid, g, items, last_item FROM (
    SELECT f.rid, f.g, list_append(f.items, x.item) AS items, x.item AS last_item,
           count(*) OVER (PARTITION BY f.g, list_append(f.items, x.item)) AS c
    FROM found f JOIN frequent_occurrences x ON x.rid = f.rid AND x.item > f.last_item) z
  JOIN sizes s USING (g)
  WHERE z.c >= s.t),
itemsets AS (SELECT g, items, count(*) AS freq FROM found GROUP BY g, items),
candidates AS (
  SELECT g, items AS whole, freq AS freq_whole, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT c.g, list_filter(c.whole, lambda v: v <> c.y) AS antecedent, [c.y] AS consequent,
         CAST(c.freq_whole AS DOUBLE) / a.freq AS confidence
  FROM candidates c
  JOIN itemsets a ON a.g = c.g AND a.items = list_filter(c.whole, lambda v: v <> c.y))
SELECT antecedent, consequent, confidence FROM rules WHERE confidence >= CAST(0.5 AS DOUBLE)
