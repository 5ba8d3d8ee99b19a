-- Baskets holding each item token and their share of all baskets.
-- DuckDB over tables registered as views under their own names.
WITH tokens AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM basket_lines),
baskets AS (
  SELECT row_number() OVER () AS rid, line_id,
         list_sort(list_distinct(list_filter(tokens, lambda x: x <> ''))) AS items
  FROM tokens),
n AS (SELECT count(*) AS n FROM baskets)
SELECT item, count(*) AS baskets, count(*) / CAST((SELECT n FROM n) AS DOUBLE) AS support
FROM (SELECT unnest(items) AS item FROM baskets)
GROUP BY item
