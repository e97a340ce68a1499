-- Per UTC day: distinct identified visitors, those with a product hit, and the share.
WITH h AS (
  SELECT DISTINCT event_id, user_id, ts, page_type FROM page_hits WHERE user_id IS NOT NULL
), d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, user_id,
         max(CASE WHEN page_type = 'product' THEN 1 ELSE 0 END) AS p
  FROM h GROUP BY ALL
)
SELECT day, CAST(count(*) AS BIGINT) AS n_visitors, CAST(sum(p) AS BIGINT) AS n_product_visitors,
       floor((20000 * sum(p) + count(*)) / (2 * count(*))) / 100.0 AS reach_pct
FROM d GROUP BY day
