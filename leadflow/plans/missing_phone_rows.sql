-- Registrations without a phone number.
SELECT row_id, name, email, session_raw FROM registrations WHERE phone IS NULL
