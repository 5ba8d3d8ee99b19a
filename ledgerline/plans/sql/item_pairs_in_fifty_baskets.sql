-- Item pairs held together by at least 50 baskets, with support, confidences and lift.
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
n AS (SELECT count(*) AS n FROM baskets),
occurrences AS (SELECT rid, unnest(items) AS item FROM baskets),
singles AS (SELECT item, count(*) AS c FROM occurrences GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_ab
  FROM occurrences a JOIN occurrences b ON a.rid = b.rid AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 50)
SELECT p.item_a, p.item_b, p.n_ab, sa.c AS n_a, sb.c AS n_b,
       p.n_ab / CAST((SELECT n FROM n) AS DOUBLE) AS support,
       CAST(p.n_ab AS DOUBLE) / sa.c AS conf_ab,
       CAST(p.n_ab AS DOUBLE) / sb.c AS conf_ba,
       p.n_ab * CAST((SELECT n FROM n) AS DOUBLE) / (sa.c * sb.c) AS lift
FROM pairs p JOIN singles sa ON sa.item = p.item_a JOIN singles sb ON sb.item = p.item_b
