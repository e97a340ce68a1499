-- Registrations of the cancelled 5/5 seminar, and all rows.
SELECT CAST(count(*) FILTER (WHERE contains(session_raw, '5/5')) AS BIGINT) AS n_matching, CAST(count(*) AS BIGINT) AS n_rows FROM registrations
