-- Distinct loan rows with the number of distinct rows per loan id.
-- DuckDB over tables registered as views under their own names.
WITH d AS (SELECT DISTINCT loan_id, gender, married, dependents, education, self_employed, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history, property_area, loan_status FROM bank_risk),
v AS (SELECT loan_id, count(*) AS versions FROM d GROUP BY loan_id)
SELECT d.*, v.versions FROM d JOIN v USING (loan_id)
