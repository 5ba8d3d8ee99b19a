-- Loan ids of test rows with outcome 1.
-- DuckDB over tables registered as views under their own names.
WITH complete AS (
  SELECT * FROM bank_risk
  WHERE loan_id IS NOT NULL AND gender IS NOT NULL AND married IS NOT NULL
    AND dependents IS NOT NULL AND education IS NOT NULL AND self_employed IS NOT NULL
    AND applicant_income IS NOT NULL AND NOT isnan(applicant_income)
    AND coapplicant_income IS NOT NULL AND NOT isnan(coapplicant_income)
    AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)
    AND loan_amount_term IS NOT NULL AND NOT isnan(loan_amount_term)
    AND credit_history IS NOT NULL AND property_area IS NOT NULL AND loan_status IS NOT NULL),
encoded AS (
  SELECT loan_id AS loanID,
         CAST(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS gender,
         CAST(CASE WHEN married = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS married,
         CAST(CASE WHEN education = 'Graduate' THEN 1 ELSE 0 END AS INTEGER) AS education,
         applicant_income AS applicantIncome,
         loan_amount AS loanAmount,
         CAST(credit_history AS INTEGER) AS creditHistory,
         CAST(CASE WHEN loan_status = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS outcome
  FROM complete),
test AS (SELECT * FROM encoded WHERE NOT (substr(md5('42:' || loanID), 1, 8) < 'e6666666'))
SELECT loanID FROM test WHERE outcome = 1
