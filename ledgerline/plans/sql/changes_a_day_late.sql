-- Changes that arrived at least 24 hours after they happened.
-- DuckDB over tables registered as views under their own names.
WITH changes AS (SELECT DISTINCT * FROM loan_updates)
SELECT change_id, loan_id, changed_at, ingested_at, (epoch_us(ingested_at) - epoch_us(changed_at)) // 3600000000 AS delay_hours
FROM changes WHERE epoch_us(ingested_at) - epoch_us(changed_at) >= 86400000000
