-- Attendance shares of registrants without a LINE id and of everyone.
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
), c AS (
  SELECT 'no_line' AS cohort, * FROM s4 WHERE line_id IS NULL AND channel NOT IN ('名單型', 'Accupass 活動通')
  UNION ALL SELECT 'all' AS cohort, * FROM s4
), t AS (SELECT cohort, count(*) AS n_cohort FROM c GROUP BY cohort),
v AS (SELECT * FROM (VALUES ('是'), ('否')) x(attended)),
k AS (
  SELECT t.cohort, v.attended, t.n_cohort,
         (SELECT count(*) FROM c WHERE c.cohort = t.cohort AND c.attended = v.attended) AS n
  FROM t, v
)
SELECT cohort, attended, CAST(n AS BIGINT) AS n, CAST(n_cohort AS BIGINT) AS n_cohort, CASE WHEN (n_cohort) > 0 THEN floor((20000 * (n) + (n_cohort)) / (2 * (n_cohort))) / 100.0 END AS share_pct FROM k
