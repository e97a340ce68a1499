-- Registrations outside the cancelled 5/5 seminar; unknown sessions kept.
SELECT row_id, session_raw FROM registrations WHERE session_raw IS NULL OR NOT contains(session_raw, '5/5')
