-- The clean basket of every line: distinct non-empty tokens, sorted.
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
  FROM tokens)
SELECT line_id, items FROM baskets
