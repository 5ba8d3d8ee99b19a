-- The loan table after applying the whole change feed, latest change per loan winning.
-- DuckDB over tables registered as views under their own names.
WITH changes AS (SELECT DISTINCT * FROM loan_updates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM changes),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, loan_status FROM bank_risk WHERE loan_id NOT IN (SELECT loan_id FROM latest)
UNION ALL
SELECT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, loan_status FROM latest WHERE op <> 'D'
