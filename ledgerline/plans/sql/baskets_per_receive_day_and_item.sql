-- Baskets per receive day and item, each line id counted once.
-- DuckDB over tables registered as views under their own names.
WITH lines AS (SELECT DISTINCT line_id, value, received_at FROM basket_lines),
tokens AS (
  SELECT CAST(received_at AS DATE) AS day,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM lines)
SELECT day, item, count(*) AS baskets
FROM (SELECT day, unnest(list_distinct(list_filter(tokens, lambda x: x <> ''))) AS item FROM tokens)
GROUP BY day, item
