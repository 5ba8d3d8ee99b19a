WITH bought AS (SELECT DISTINCT basket_id, item FROM purchase_events WHERE item IS NOT NULL AND qty > 0),
pairs AS (SELECT a.item, b.item AS other, count(*)::DOUBLE AS n FROM bought a JOIN bought b ON a.basket_id = b.basket_id AND a.item <> b.item GROUP BY ALL),
known AS (SELECT item_code AS item, department, is_active FROM item_catalog WHERE department IS NOT NULL AND item_code IN (SELECT item FROM bought)),
sides AS (SELECT a.item AS delisted, b.item AS replacement FROM known a JOIN known b ON a.department = b.department AND NOT a.is_active AND b.is_active),
products AS (SELECT s.delisted, s.replacement, sum(p.n * q.n) AS product FROM sides s JOIN pairs p ON p.item = s.delisted
             JOIN pairs q ON q.item = s.replacement AND q.other = p.other GROUP BY ALL),
squares AS (SELECT s.delisted, s.replacement,
    (SELECT coalesce(sum(n * n), 0) FROM pairs p WHERE p.item = s.delisted AND p.other <> s.replacement) AS a,
    (SELECT coalesce(sum(n * n), 0) FROM pairs p WHERE p.item = s.replacement AND p.other <> s.delisted) AS b FROM sides s)
SELECT delisted, replacement, CASE WHEN a * b > 0 THEN coalesce(product, 0) / sqrt(a * b) ELSE 0 END AS likeness
FROM squares LEFT JOIN products USING (delisted, replacement)
