-- Rules at support 0.2 and confidence 0.6 mined within each checkout channel.
-- DuckDB over tables registered as views under their own names.
WITH RECURSIVE events AS (SELECT DISTINCT * FROM purchase_events),
purchases AS (SELECT * FROM events WHERE item IS NOT NULL AND qty > 0),
checkout AS (
  SELECT basket_id, channel, list_sort(list_distinct(list(item))) AS items
  FROM purchases GROUP BY basket_id, channel),
src AS (SELECT row_number() OVER () AS rid, channel, items FROM checkout),
sizes AS (SELECT channel, count(*) AS n, ceil(CAST(0.2 AS DOUBLE) * count(*)) AS t FROM src GROUP BY channel),
occurrences AS (SELECT rid, channel, unnest(items) AS item FROM src),
singles AS (
  SELECT o.channel, o.item FROM occurrences o JOIN sizes s USING (channel)
  GROUP BY o.channel, o.item, s.t HAVING count(*) >= s.t),
frequent_occurrences AS (SELECT rid, channel, item FROM occurrences SEMI JOIN singles USING (channel, item)),
found(rid, channel, items, last_item) AS (
  SELECT rid, channel, [item], item FROM frequent_occurrences
  UNION ALL
  SELECT rid, channel, items, last_item FROM (
    SELECT f.rid, f.channel, list_append(f.items, x.item) AS items, x.item AS last_item,
           count(*) OVER (PARTITION BY f.channel, list_append(f.items, x.item)) AS c
    FROM found f JOIN frequent_occurrences x ON x.rid = f.rid AND x.item > f.last_item) z
  JOIN sizes s USING (channel)
  WHERE z.c >= s.t),
itemsets AS (SELECT channel, items, count(*) AS freq FROM found GROUP BY channel, items),
candidates AS (
  SELECT channel, items AS whole, freq AS freq_whole, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT c.channel, list_filter(c.whole, lambda v: v <> c.y) AS antecedent, [c.y] AS consequent,
         CAST(c.freq_whole AS DOUBLE) / a.freq AS confidence
  FROM candidates c
  JOIN itemsets a ON a.channel = c.channel AND a.items = list_filter(c.whole, lambda v: v <> c.y))
SELECT channel, antecedent, consequent, confidence FROM rules WHERE confidence >= CAST(0.6 AS DOUBLE)
