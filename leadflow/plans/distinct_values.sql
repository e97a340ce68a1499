-- Domain of each registration category column, null included.
SELECT DISTINCT 'variation' AS column_name, variation AS value FROM registrations
UNION
SELECT DISTINCT 'session_raw' AS column_name, session_raw AS value FROM registrations
UNION
SELECT DISTINCT 'salary_band' AS column_name, salary_band AS value FROM registrations
UNION
SELECT DISTINCT 'channel' AS column_name, channel AS value FROM registrations
UNION
SELECT DISTINCT 'attended' AS column_name, attended AS value FROM registrations
