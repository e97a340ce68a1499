-- Course pages: views, visitors, visits, visits that go on to checkout, time spent.
-- uses: browse_sessions, product_page_duration
WITH h AS (
  SELECT DISTINCT h.event_id, h.user_id, h.ts, h.page_type, s.session_start,
         CASE WHEN h.page_type = 'product' THEN rtrim(lower(split_part(h.page_path, '?', 1)), '/') END AS page
  FROM page_hits h JOIN browse_sessions s ON h.user_id = s.user_id AND h.ts BETWEEN s.session_start AND s.session_end
), v AS (
  SELECT page, user_id, session_start, min((ts, event_id)) AS first_view
  FROM h WHERE page_type = 'product' GROUP BY ALL
), c AS (
  SELECT user_id, session_start, max((ts, event_id)) AS last_checkout
  FROM h WHERE page_type = 'checkout' GROUP BY ALL
), visits AS (
  SELECT page, count(*) AS n_visits, count(*) FILTER (WHERE last_checkout > first_view) AS n_checkout_visits
  FROM v LEFT JOIN c USING (user_id, session_start) GROUP BY page
), views AS (
  SELECT page, count(*) AS n_views, count(DISTINCT h.user_id) AS n_visitors, avg(duration_seconds) AS mean_seconds
  FROM h JOIN product_page_duration d USING (event_id) GROUP BY page
)
SELECT page, n_views, n_visitors, n_visits, n_checkout_visits,
       floor((n_checkout_visits * 20000 + n_visits) / (n_visits * 2)) / 100.0 AS checkout_pct, mean_seconds
FROM views JOIN visits USING (page)
