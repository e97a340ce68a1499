-- Steps between pages within visits, with where visits begin and end.
-- uses: browse_sessions
WITH h AS (
  SELECT DISTINCT h.event_id, h.user_id, h.ts, s.session_start,
         coalesce(nullif(rtrim(lower(split_part(h.page_path, '?', 1)), '/'), ''), '/') AS page
  FROM page_hits h JOIN browse_sessions s ON h.user_id = s.user_id AND h.ts BETWEEN s.session_start AND s.session_end
), steps AS (
  SELECT user_id, page AS from_page, coalesce(lead(page) OVER visit, '(end)') AS to_page
  FROM h WINDOW visit AS (PARTITION BY user_id, session_start ORDER BY ts, event_id)
  UNION ALL
  SELECT user_id, '(start)', arg_min(page, (ts, event_id)) FROM h GROUP BY user_id, session_start
), flow AS (
  SELECT from_page, to_page, count(*) AS n_steps, count(DISTINCT user_id) AS n_visitors FROM steps GROUP BY ALL
), leaving AS (
  SELECT from_page, count(*) AS n FROM steps GROUP BY ALL
)
SELECT from_page, to_page, n_steps, n_visitors, floor((n_steps * 20000 + n) / (n * 2)) / 100.0 AS share_pct
FROM flow JOIN leaving USING (from_page)
