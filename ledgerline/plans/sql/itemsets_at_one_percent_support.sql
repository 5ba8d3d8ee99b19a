-- Frequent itemsets at support 0.01, counted level by level over basket occurrences.
-- DuckDB over tables registered as views under their own names.
WITH RECURSIVE tokens AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM basket_lines),
baskets AS (
  SELECT row_number() OVER () AS rid, line_id,
         list_sort(list_distinct(list_filter(tokens, lambda x: x <> ''))) AS items
  FROM tokens),
threshold AS (SELECT ceil(CAST(0.01 AS DOUBLE) * count(*)) AS t, count(*) AS n FROM baskets),
occurrences AS (SELECT rid, unnest(items) AS item FROM baskets),
singles AS (SELECT item FROM occurrences GROUP BY item HAVING count(*) >= (SELECT t FROM threshold)),
frequent_occurrences AS (SELECT rid, item FROM occurrences SEMI JOIN singles USING (item)),
found(rid, items, last_item) AS (
  SELECT rid, [item], item FROM frequent_occurrences
  UNION ALL
  SELECT rid, items, last_item FROM (
    SELECT f.rid, list_append(f.items, x.item) AS items, x.item AS last_item,
           count(*) OVER (PARTITION BY list_append(f.items, x.item)) AS c
    FROM found f JOIN frequent_occurrences x ON x.rid = f.rid AND x.item > f.last_item)
  WHERE c >= (SELECT t FROM threshold)),
itemsets AS (SELECT items, count(*) AS freq FROM found GROUP BY items)
SELECT items, freq FROM itemsets
