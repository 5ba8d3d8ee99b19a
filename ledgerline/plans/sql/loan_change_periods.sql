-- Each loan change with the period it was current.
-- DuckDB over tables registered as views under their own names.
WITH changes AS (SELECT DISTINCT * FROM loan_updates),
ordered AS (
  SELECT loan_id, change_id, op, changed_at,
         lead(changed_at) OVER (PARTITION BY loan_id ORDER BY changed_at, change_id) AS valid_to
  FROM changes)
SELECT loan_id, change_id, op, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM ordered
