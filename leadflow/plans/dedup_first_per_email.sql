-- First registration per email in sheet order.
SELECT row_id, email FROM registrations QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
