-- Refunded share of de-duplicated enrollments with a known flag.
WITH e1 AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (
    PARTITION BY student_id, name, email, contact_phone, line_id, enrolled_on, course_plan, refunded ORDER BY row_id) = 1
), e2 AS (
  SELECT * FROM e1 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
), enr AS (
  SELECT row_id, student_id, name, email, contact_phone AS phone, line_id, enrolled_on, course_plan, refunded
  FROM e2 QUALIFY row_number() OVER (PARTITION BY contact_phone ORDER BY row_id) = 1
), a AS (
  SELECT count(*) FILTER (WHERE refunded = '是') AS n_refunded, count(refunded) AS n_flagged FROM enr
)
SELECT CAST(n_refunded AS BIGINT) AS n_refunded, CAST(n_flagged AS BIGINT) AS n_flagged, CASE WHEN (n_flagged) > 0 THEN floor((20000 * (n_refunded) + (n_flagged)) / (2 * (n_flagged))) / 100.0 END AS refund_pct FROM a
