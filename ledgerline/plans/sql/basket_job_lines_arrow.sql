-- Itemset and rule lines of the whole basket job at support 0.5, confidence 0.5, arrow rule style.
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
threshold AS (SELECT ceil(CAST(0.5 AS DOUBLE) * count(*)) AS t, count(*) AS n FROM baskets),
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
itemsets AS (SELECT items, count(*) AS freq FROM found GROUP BY items),
candidates AS (
  SELECT items AS whole, freq AS freq_whole, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(c.whole, lambda v: v <> c.y) AS antecedent, [c.y] AS consequent,
         c.freq_whole, a.freq AS freq_antecedent, s.freq AS freq_consequent,
         CAST(c.freq_whole AS DOUBLE) / a.freq AS confidence
  FROM candidates c
  JOIN itemsets a ON a.items = list_filter(c.whole, lambda v: v <> c.y)
  JOIN itemsets s ON s.items = [c.y])
SELECT 'itemset' AS kind, '[' || array_to_string(items, ', ') || ']' || chr(9) || CAST(freq AS VARCHAR) AS line FROM itemsets
UNION ALL
SELECT 'rule' AS kind, '[' || array_to_string(antecedent, ', ') || ']' || ' => ' || '[' || array_to_string(consequent, ', ') || ']' || ' ' || chr(9) || ' ' || CAST((freq_whole * 200 + freq_antecedent) // (2 * freq_antecedent) // 100 AS VARCHAR) || '.' || lpad(CAST((freq_whole * 200 + freq_antecedent) // (2 * freq_antecedent) % 100 AS VARCHAR), 2, '0') || ' ' AS line FROM rules WHERE confidence >= CAST(0.5 AS DOUBLE)
