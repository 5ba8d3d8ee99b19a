-- Loan rows without NULL or NaN in any column.
-- DuckDB over tables registered as views under their own names.
WITH complete AS (
  SELECT * FROM bank_risk
  WHERE loan_id IS NOT NULL AND gender IS NOT NULL AND married IS NOT NULL
    AND dependents IS NOT NULL AND education IS NOT NULL AND self_employed IS NOT NULL
    AND applicant_income IS NOT NULL AND NOT isnan(applicant_income)
    AND coapplicant_income IS NOT NULL AND NOT isnan(coapplicant_income)
    AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)
    AND loan_amount_term IS NOT NULL AND NOT isnan(loan_amount_term)
    AND credit_history IS NOT NULL AND property_area IS NOT NULL AND loan_status IS NOT NULL)
SELECT * FROM complete
