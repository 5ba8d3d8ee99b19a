-- The last change of every loan in the change feed.
-- DuckDB over tables registered as views under their own names.
WITH changes AS (SELECT DISTINCT * FROM loan_updates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM changes),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT loan_id, change_id, op, changed_at FROM latest
