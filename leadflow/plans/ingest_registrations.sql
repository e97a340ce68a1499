-- Landed registrations: every row unchanged.
SELECT * FROM registrations
