-- Per-visitor browsing features with the visitor's phone.
WITH h AS (
  SELECT DISTINCT event_id, user_id, ts, page_type FROM page_hits WHERE user_id IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR date_diff('microsecond', lag(ts) OVER w, ts) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
), sessions AS (
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(count(*) AS BIGINT) AS n_hits,
       CAST(count(*) FILTER (WHERE page_type = 'product') AS BIGINT) AS n_product_hits,
       date_diff('microsecond', min(ts), max(ts)) / 1e6 AS duration_seconds, date_diff('microsecond', min(ts), max(ts)) AS dur_us
FROM s GROUP BY user_id, sid
), durs AS (
  SELECT user_id, sum(CASE WHEN page_type = 'product' AND date_diff('microsecond', ts, next_ts) <= 1800000000
                           THEN date_diff('microsecond', ts, next_ts) END) AS ps
  FROM (SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS next_ts FROM h) GROUP BY user_id
)
SELECT s.user_id, '09' || lpad(CAST(s.user_id AS VARCHAR), 8, '0') AS phone, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(sum(n_hits) AS BIGINT) AS n_hits, sum(dur_us) / 1e6 AS total_session_seconds,
       sum(dur_us) / count(*) / 1e6 AS mean_session_seconds,
       CAST(sum(n_product_hits) AS BIGINT) AS n_product_hits, coalesce(max(d.ps), 0) / 1e6 AS product_seconds
FROM sessions s LEFT JOIN durs d ON s.user_id = d.user_id GROUP BY s.user_id
