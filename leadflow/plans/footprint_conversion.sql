-- Registrants by the furthest page they had seen before the day of their seminar.
-- uses: clean_registrations, build_customer_table
WITH d AS (
  SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
         try_strptime('2018/' || trim(session_date), '%Y/%m/%d')::DATE AS seminar_day
  FROM clean_registrations
), n AS (
  SELECT *, CASE WHEN starts_with(digits, '886') THEN '0' || substr(digits, 4)
                 WHEN length(digits) = 9 AND starts_with(digits, '9') THEN '0' || digits ELSE digits END AS local
  FROM d
), r AS (
  SELECT n.phone, n.attended, seminar_day, substr(local, 3)::BIGINT AS user_id, c.bought
  FROM n JOIN build_customer_table c ON n.phone = c.phone
  WHERE seminar_day IS NOT NULL AND regexp_full_match(local, '09[0-9]{8}')
), f AS (
  SELECT r.phone, any_value(r.attended) AS attended, any_value(bought) AS bought,
         CASE WHEN bool_or(page_type = 'checkout') THEN 'checkout' WHEN bool_or(page_type = 'product') THEN 'product'
              WHEN count(h.event_id) > 0 THEN 'other' ELSE 'none' END AS footprint
  FROM r LEFT JOIN page_hits h ON h.user_id = r.user_id AND h.ts::DATE < r.seminar_day GROUP BY r.phone
), c AS (
  SELECT footprint, count(*) AS n_registrants, count(*) FILTER (WHERE attended = '是') AS n_attended,
         count(*) FILTER (WHERE bought = '有買') AS n_bought
  FROM f GROUP BY footprint
)
SELECT *, floor((n_attended * 20000 + n_registrants) / (n_registrants * 2)) / 100.0 AS attended_pct,
       floor((n_bought * 20000 + n_registrants) / (n_registrants * 2)) / 100.0 AS bought_pct
FROM c
