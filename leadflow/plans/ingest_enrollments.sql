-- Landed enrollments: every row unchanged.
SELECT * FROM enrollments
