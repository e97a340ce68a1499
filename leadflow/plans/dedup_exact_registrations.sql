-- Registrations that do not repeat an earlier row exactly.
SELECT row_id FROM registrations QUALIFY row_number() OVER (
  PARTITION BY registered_on, variation, name, phone, email, session_raw, salary_band,
               occupation, channel, attended, line_id, ip ORDER BY row_id) = 1
