-- Each acquisition channel from registration to refund.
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
), e1 AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (
    PARTITION BY student_id, name, email, contact_phone, line_id, enrolled_on, course_plan, refunded ORDER BY row_id) = 1
), e2 AS (
  SELECT * FROM e1 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
), e3 AS (
  SELECT * FROM e2 QUALIFY row_number() OVER (PARTITION BY contact_phone ORDER BY row_id) = 1
), c AS (
  SELECT channel, count(*) AS n_registered, count(*) FILTER (WHERE attended = '是') AS n_attended,
         count(*) FILTER (WHERE refunded = '否') AS n_bought, count(*) FILTER (WHERE refunded = '是') AS n_refunded, count(refunded) AS known
  FROM s4 LEFT JOIN e3 ON phone IS NOT DISTINCT FROM contact_phone GROUP BY channel
)
SELECT channel, n_registered, n_attended, n_bought, n_refunded, CASE WHEN n_registered > 0 THEN floor((20000 * n_attended + n_registered) / (2 * n_registered)) / 100.0 END AS attendance_pct,
       CASE WHEN n_attended > 0 THEN floor((20000 * n_bought + n_attended) / (2 * n_attended)) / 100.0 END AS purchase_pct, CASE WHEN known > 0 THEN floor((20000 * n_refunded + known) / (2 * known)) / 100.0 END AS refund_pct
FROM c
