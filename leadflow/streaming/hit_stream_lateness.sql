-- Hits by days between their own day and their arrival, and how many come later still.
WITH h AS (
  SELECT DISTINCT event_id, greatest(CAST(received_at AS DATE) - CAST(ts AS DATE), 0) AS days_late
  FROM page_hits WHERE user_id IS NOT NULL
), d AS (
  SELECT days_late, count(*) AS n_hits FROM h GROUP BY ALL
), m AS (
  SELECT a.days_late, a.n_hits, (SELECT count(*) FROM h WHERE h.days_late > a.days_late) AS n_missing, (SELECT count(*) FROM h) AS n FROM d a
)
SELECT days_late, n_hits, n_missing, floor((n_missing * 20000 + n) / (n * 2)) / 100.0 AS missing_pct FROM m
