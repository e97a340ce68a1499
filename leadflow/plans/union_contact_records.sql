-- All registrations, then all enrollments, with columns matched by name.
SELECT CAST(0 AS INTEGER) AS input_idx, row_id, sheet_idx, sheet_name, registered_on, variation, name, phone, email, session_raw,
       salary_band, occupation, channel, attended, line_id, ip, CAST(NULL AS VARCHAR) AS student_id, CAST(NULL AS DATE) AS enrolled_on,
       CAST(NULL AS VARCHAR) AS course_plan, CAST(NULL AS VARCHAR) AS refunded
FROM registrations
UNION ALL
SELECT 1, row_id, NULL, NULL, NULL, NULL, name, contact_phone, email, NULL, NULL, NULL, NULL, NULL, line_id, NULL,
       student_id, enrolled_on, course_plan, refunded
FROM enrollments
