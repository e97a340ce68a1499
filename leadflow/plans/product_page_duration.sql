-- Seconds from each product hit to the same visitor's next hit, when within 30 minutes.
WITH h AS (
  SELECT DISTINCT event_id, user_id, ts, page_type FROM page_hits WHERE user_id IS NOT NULL
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS next_ts FROM h
)
SELECT event_id, user_id, ts,
       CASE WHEN date_diff('microsecond', ts, next_ts) <= 1800000000
            THEN date_diff('microsecond', ts, next_ts) / 1e6 END AS duration_seconds
FROM n WHERE page_type = 'product'
