-- Distinct names, emails and phones, null counted once.
SELECT 'name' AS column_name, CAST(count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct, CAST(count(*) AS BIGINT) AS n_rows FROM registrations
UNION ALL
SELECT 'email' AS column_name, CAST(count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct, CAST(count(*) AS BIGINT) AS n_rows FROM registrations
UNION ALL
SELECT 'phone' AS column_name, CAST(count(DISTINCT phone) + max(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct, CAST(count(*) AS BIGINT) AS n_rows FROM registrations
