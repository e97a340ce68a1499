-- Attendance rate per acquisition channel.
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
  SELECT channel, count(*) AS n_registered, count(*) FILTER (WHERE attended = '是') AS n_attended FROM s4 GROUP BY channel
)
SELECT channel, CAST(n_registered AS BIGINT) AS n_registered, CAST(n_attended AS BIGINT) AS n_attended, CASE WHEN (n_registered) > 0 THEN floor((20000 * (n_attended) + (n_registered)) / (2 * (n_registered))) / 100.0 END AS attendance_pct FROM a
