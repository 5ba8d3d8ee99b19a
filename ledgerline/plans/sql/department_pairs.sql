WITH scans AS (SELECT DISTINCT basket_id, item FROM purchase_events WHERE item IS NOT NULL AND qty > 0),
n AS (SELECT count(DISTINCT basket_id)::DOUBLE AS n FROM scans),
held AS (SELECT DISTINCT basket_id, department FROM scans JOIN item_catalog ON item_code = item WHERE department IS NOT NULL),
single AS (SELECT department, count(*) AS held FROM held GROUP BY department),
pairs AS (
  SELECT a.department AS antecedent, c.department AS consequent, count(*) AS baskets
  FROM held a JOIN held c ON a.basket_id = c.basket_id AND a.department <> c.department
  GROUP BY ALL)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / sa.held AS confidence,
       (baskets / sa.held) / (sc.held / n) AS lift
FROM pairs, n
JOIN single sa ON sa.department = antecedent
JOIN single sc ON sc.department = consequent
