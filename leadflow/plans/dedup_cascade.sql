-- First per email, then first per phone among the survivors.
WITH a AS (SELECT * FROM registrations QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1)
SELECT row_id, email, phone FROM a QUALIFY row_number() OVER (PARTITION BY phone ORDER BY row_id) = 1
