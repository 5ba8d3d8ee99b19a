-- NULL and NaN counts per loan column and for whole rows.
-- DuckDB over tables registered as views under their own names.
SELECT 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'married' AS column_name, count(*) FILTER (WHERE married IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'dependents' AS column_name, count(*) FILTER (WHERE dependents IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'education' AS column_name, count(*) FILTER (WHERE education IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'self_employed' AS column_name, count(*) FILTER (WHERE self_employed IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'applicant_income' AS column_name, count(*) FILTER (WHERE applicant_income IS NULL) AS nulls, count(*) FILTER (WHERE isnan(applicant_income)) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'coapplicant_income' AS column_name, count(*) FILTER (WHERE coapplicant_income IS NULL) AS nulls, count(*) FILTER (WHERE isnan(coapplicant_income)) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'loan_amount' AS column_name, count(*) FILTER (WHERE loan_amount IS NULL) AS nulls, count(*) FILTER (WHERE isnan(loan_amount)) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'loan_amount_term' AS column_name, count(*) FILTER (WHERE loan_amount_term IS NULL) AS nulls, count(*) FILTER (WHERE isnan(loan_amount_term)) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'credit_history' AS column_name, count(*) FILTER (WHERE credit_history IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'property_area' AS column_name, count(*) FILTER (WHERE property_area IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT 'loan_status' AS column_name, count(*) FILTER (WHERE loan_status IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
UNION ALL
SELECT '*' AS column_name, count(*) FILTER (WHERE loan_id IS NULL OR gender IS NULL OR married IS NULL OR dependents IS NULL OR education IS NULL OR self_employed IS NULL OR applicant_income IS NULL OR isnan(applicant_income) OR coapplicant_income IS NULL OR isnan(coapplicant_income) OR loan_amount IS NULL OR isnan(loan_amount) OR loan_amount_term IS NULL OR isnan(loan_amount_term) OR credit_history IS NULL OR property_area IS NULL OR loan_status IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count(*) AS rows FROM bank_risk
