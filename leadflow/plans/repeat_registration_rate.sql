-- Share of repeat-email rows, and attendance of first and repeat rows.
WITH s1 AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY row_id) > 1 AS r
  FROM registrations WHERE session_raw IS NULL OR NOT contains(session_raw, '5/5')
), a AS (
  SELECT count(*) AS n_rows, count(*) FILTER (WHERE r) AS n_repeat, count(*) FILTER (WHERE NOT r) AS nf,
         count(*) FILTER (WHERE NOT r AND attended = '是') AS af, count(*) FILTER (WHERE r AND attended = '是') AS ar
  FROM s1
)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_repeat AS BIGINT) AS n_repeat, CASE WHEN (n_rows) > 0 THEN floor((20000 * (n_repeat) + (n_rows)) / (2 * (n_rows))) / 100.0 END AS repeat_pct, CASE WHEN (nf) > 0 THEN floor((20000 * (af) + (nf)) / (2 * (nf))) / 100.0 END AS first_attended_pct, CASE WHEN (n_repeat) > 0 THEN floor((20000 * (ar) + (n_repeat)) / (2 * (n_repeat))) / 100.0 END AS repeat_attended_pct FROM a
