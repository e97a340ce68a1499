-- The first five registrations in sheet order.
SELECT * FROM registrations ORDER BY row_id LIMIT 5
