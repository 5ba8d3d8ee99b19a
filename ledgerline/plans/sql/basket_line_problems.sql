-- Basket lines that mining would reject or alter, one row per line and reason.
-- DuckDB over tables registered as views under their own names.
WITH tokens AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM basket_lines),
reasons AS (
  SELECT line_id, 'empty' AS reason FROM tokens
  WHERE len(list_filter(tokens, lambda x: x <> '')) = 0
  UNION
  SELECT line_id, 'empty_token' FROM tokens
  WHERE list_contains(tokens, '') AND len(list_filter(tokens, lambda x: x <> '')) > 0
  UNION
  SELECT line_id, 'repeated_item' FROM tokens WHERE len(tokens) > len(list_distinct(tokens))
  UNION
  SELECT line_id, 'unknown_item'
  FROM (SELECT line_id, unnest(tokens) AS token FROM tokens)
  WHERE token <> '' AND token NOT IN (SELECT item_code FROM item_catalog WHERE item_code IS NOT NULL)
  UNION
  SELECT line_id, 'duplicate_row' FROM basket_lines GROUP BY line_id HAVING count(*) > 1)
SELECT DISTINCT line_id, reason FROM reasons
