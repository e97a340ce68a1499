-- Whether each registration repeats an earlier email.
SELECT row_id, row_number() OVER (PARTITION BY email ORDER BY row_id) > 1 AS is_repeat FROM registrations
