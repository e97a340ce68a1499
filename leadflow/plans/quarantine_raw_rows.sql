-- Raw rows with values that later steps would miscount or fail to match.
-- uses: split_sessions
WITH r AS (
  SELECT r.*, s.session_date, s.weekday, s.venue FROM registrations r JOIN split_sessions s USING (row_id)
)
SELECT 'registrations' AS table_name, CAST(row_id AS VARCHAR) AS row_key, 'phone' AS rule FROM r
WHERE NOT regexp_full_match(regexp_replace(phone, '[^0-9]', '', 'g'), '(0|886)?9[0-9]{8}')
UNION ALL
SELECT 'registrations', CAST(row_id AS VARCHAR), 'session_raw' FROM r
WHERE session_raw NOT IN ('名單型', '活動通') AND (session_date IS NULL OR weekday IS NULL OR venue IS NULL)
UNION ALL
SELECT 'registrations', CAST(row_id AS VARCHAR), 'registered_on' FROM r WHERE registered_on > DATE '2018-12-31'
UNION ALL
SELECT 'registrations', CAST(row_id AS VARCHAR), 'attended' FROM r WHERE attended NOT IN ('是', '否')
UNION ALL
SELECT 'enrollments', CAST(row_id AS VARCHAR), 'contact_phone' FROM enrollments
WHERE NOT regexp_full_match(regexp_replace(contact_phone, '[^0-9]', '', 'g'), '(0|886)?9[0-9]{8}')
UNION ALL
SELECT 'enrollments', CAST(row_id AS VARCHAR), 'refunded' FROM enrollments WHERE refunded NOT IN ('是', '否')
UNION ALL
SELECT 'profiles', phone, 'age' FROM profiles WHERE age NOT BETWEEN 1 AND 120
UNION ALL
SELECT DISTINCT 'page_hits', CAST(event_id AS VARCHAR), 'received_at' FROM page_hits WHERE received_at < ts
UNION ALL
SELECT DISTINCT 'page_hits', CAST(event_id AS VARCHAR), 'user_id' FROM page_hits WHERE user_id NOT BETWEEN 0 AND 99999999
