-- De-duplicated enrollments.
WITH e1 AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (
    PARTITION BY student_id, name, email, contact_phone, line_id, enrolled_on, course_plan, refunded ORDER BY row_id) = 1
), e2 AS (
  SELECT * FROM e1 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
), enr AS (
  SELECT row_id, student_id, name, email, contact_phone AS phone, line_id, enrolled_on, course_plan, refunded
  FROM e2 QUALIFY row_number() OVER (PARTITION BY contact_phone ORDER BY row_id) = 1
)
SELECT * FROM enr
