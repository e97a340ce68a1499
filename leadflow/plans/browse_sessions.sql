-- Sessions per visitor: a gap over 30 minutes to the previous hit starts a new one.
WITH h AS (
  SELECT DISTINCT event_id, user_id, ts, page_type FROM page_hits WHERE user_id IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR date_diff('microsecond', lag(ts) OVER w, ts) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(count(*) AS BIGINT) AS n_hits,
       CAST(count(*) FILTER (WHERE page_type = 'product') AS BIGINT) AS n_product_hits,
       date_diff('microsecond', min(ts), max(ts)) / 1e6 AS duration_seconds
FROM s GROUP BY user_id, sid
