WITH complete AS (
  SELECT * FROM bank_risk WHERE gender IS NOT NULL AND married IS NOT NULL AND dependents IS NOT NULL AND education IS NOT NULL
    AND self_employed IS NOT NULL AND applicant_income IS NOT NULL AND coapplicant_income IS NOT NULL AND loan_amount IS NOT NULL
    AND loan_amount_term IS NOT NULL AND credit_history IS NOT NULL AND property_area IS NOT NULL AND loan_status IS NOT NULL AND loan_id IS NOT NULL
    AND NOT isnan(applicant_income) AND NOT isnan(coapplicant_income) AND NOT isnan(loan_amount) AND NOT isnan(loan_amount_term)),
changed AS (
  SELECT DISTINCT * FROM loan_updates WHERE op <> 'D' AND gender IS NOT NULL AND married IS NOT NULL AND dependents IS NOT NULL
    AND education IS NOT NULL AND self_employed IS NOT NULL AND applicant_income IS NOT NULL AND coapplicant_income IS NOT NULL
    AND loan_amount IS NOT NULL AND loan_amount_term IS NOT NULL AND credit_history IS NOT NULL AND property_area IS NOT NULL
    AND loan_status IS NOT NULL AND NOT isnan(applicant_income) AND NOT isnan(coapplicant_income) AND NOT isnan(loan_amount) AND NOT isnan(loan_amount_term)),
applications AS (
  SELECT NULL::DATE AS month, gender, married, education, applicant_income, loan_amount, credit_history FROM complete
  UNION ALL
  SELECT date_trunc('month', changed_at)::DATE, gender, married, education, applicant_income, loan_amount, credit_history FROM changed),
features AS (
  SELECT month, unnest(['gender', 'married', 'education', 'applicant_income', 'loan_amount', 'credit_history']) AS feature,
    unnest([(gender = 'Male')::DOUBLE, (married = 'Yes')::DOUBLE, (education = 'Graduate')::DOUBLE, applicant_income::DOUBLE,
            loan_amount::DOUBLE, credit_history::DOUBLE]) AS value FROM applications),
points AS (SELECT DISTINCT feature, value FROM features),
months AS (SELECT month, feature, count(*) AS applications FROM features WHERE month IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT m.month, p.feature, p.value, m.applications,
    (SELECT count(*) FROM features b WHERE b.month IS NULL AND b.feature = p.feature AND b.value = p.value) AS base_n,
    (SELECT count(*) FROM features s WHERE s.month = m.month AND s.feature = p.feature AND s.value = p.value) AS own_n
  FROM months m JOIN points p USING (feature)),
shares AS (
  SELECT month, feature, applications,
    sum(base_n) OVER w / nullif(sum(base_n) OVER (PARTITION BY month, feature), 0) AS base_share, sum(own_n) OVER w / applications AS own_share
  FROM grid WINDOW w AS (PARTITION BY month, feature ORDER BY value))
SELECT month, feature, applications, max(abs(base_share - own_share)) AS drift FROM shares GROUP BY month, feature, applications
