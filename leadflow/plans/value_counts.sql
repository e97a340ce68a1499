-- Value frequencies of the registration category columns, ranked.
WITH l AS (
  SELECT 'variation' AS column_name, variation AS value FROM registrations
  UNION ALL SELECT 'session_raw' AS column_name, session_raw AS value FROM registrations
  UNION ALL SELECT 'salary_band' AS column_name, salary_band AS value FROM registrations
  UNION ALL SELECT 'occupation' AS column_name, occupation AS value FROM registrations
  UNION ALL SELECT 'channel' AS column_name, channel AS value FROM registrations
  UNION ALL SELECT 'attended' AS column_name, attended AS value FROM registrations
), c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM c
