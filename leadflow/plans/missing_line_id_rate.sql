-- Share of registrants without a LINE id outside the sentinel channels.
WITH s1 AS (
  SELECT * FROM registrations WHERE session_raw IS NULL OR NOT contains(session_raw, '5/5')
), s2 AS (
  SELECT * FROM s1 QUALIFY row_number() OVER (
    PARTITION BY registered_on, variation, name, phone, email, session_raw, salary_band,
                 occupation, channel, attended, line_id, ip ORDER BY row_id) = 1
), s3 AS (
  SELECT * FROM s2 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
), s3b AS (
  SELECT * FROM s3 QUALIFY row_number() OVER (PARTITION BY phone ORDER BY row_id) = 1
), s4 AS (
  SELECT * REPLACE (CASE WHEN session_raw = '名單型' THEN '名單型'
                         WHEN session_raw = '活動通' OR channel IS NULL THEN 'Accupass 活動通'
                         WHEN channel = 'Facebook  社團' THEN 'Facebook 社團'
                         ELSE channel END AS channel)
  FROM s3b
), a AS (
  SELECT count(*) FILTER (WHERE line_id IS NULL AND channel NOT IN ('名單型', 'Accupass 活動通')) AS n_missing, count(*) AS n_rows FROM s4
)
SELECT CAST(n_missing AS BIGINT) AS n_missing, CAST(n_rows AS BIGINT) AS n_rows, CASE WHEN (n_rows) > 0 THEN floor((20000 * (n_missing) + (n_rows)) / (2 * (n_rows))) / 100.0 END AS missing_pct FROM a
