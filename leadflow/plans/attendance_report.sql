-- Registrants by seven dimensions against attendance, with totals.
WITH s1 AS (
  SELECT * FROM registrations WHERE session_raw IS NULL OR NOT contains(session_raw, '5/5')
), s2 AS (
  SELECT * FROM s1 QUALIFY row_number() OVER (
    PARTITION BY registered_on, variation, name, phone, email, session_raw, salary_band,
                 occupation, channel, attended, line_id, ip ORDER BY row_id) = 1
), s3 AS (
  SELECT * FROM s2 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
), s3b AS (
  SELECT * FROM s3 QUALIFY row_number() OVER (PARTITION BY phone ORDER BY row_id) = 1
), s4 AS (
  SELECT * REPLACE (CASE WHEN session_raw = '名單型' THEN '名單型'
                         WHEN session_raw = '活動通' OR channel IS NULL THEN 'Accupass 活動通'
                         WHEN channel = 'Facebook  社團' THEN 'Facebook 社團'
                         ELSE channel END AS channel)
  FROM s3b
), s5 AS (
  SELECT * REPLACE (
    CASE WHEN session_raw IN ('名單型', '活動通') AND sheet_name = session_raw THEN NULL ELSE sheet_name END AS sheet_name,
    CASE WHEN session_raw IN ('名單型', '活動通') AND variation = session_raw THEN NULL ELSE variation END AS variation,
    CASE WHEN session_raw IN ('名單型', '活動通') AND name = session_raw THEN NULL ELSE name END AS name,
    CASE WHEN session_raw IN ('名單型', '活動通') AND phone = session_raw THEN NULL ELSE phone END AS phone,
    CASE WHEN session_raw IN ('名單型', '活動通') AND email = session_raw THEN NULL ELSE email END AS email,
    CASE WHEN session_raw IN ('名單型', '活動通') AND session_raw = session_raw THEN NULL ELSE session_raw END AS session_raw,
    CASE WHEN session_raw IN ('名單型', '活動通') AND salary_band = session_raw THEN NULL ELSE salary_band END AS salary_band,
    CASE WHEN session_raw IN ('名單型', '活動通') AND occupation = session_raw THEN NULL ELSE occupation END AS occupation,
    CASE WHEN session_raw IN ('名單型', '活動通') AND channel = session_raw THEN NULL ELSE channel END AS channel,
    CASE WHEN session_raw IN ('名單型', '活動通') AND attended = session_raw THEN NULL ELSE attended END AS attended,
    CASE WHEN session_raw IN ('名單型', '活動通') AND line_id = session_raw THEN NULL ELSE line_id END AS line_id,
    CASE WHEN session_raw IN ('名單型', '活動通') AND ip = session_raw THEN NULL ELSE ip END AS ip
  ) FROM s4
), s6 AS (
  SELECT * REPLACE (last_value(registered_on IGNORE NULLS) OVER w AS registered_on,
                    last_value(session_raw IGNORE NULLS) OVER w AS session_raw)
  FROM s5 WINDOW w AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s7a AS (
  SELECT *,
    CASE WHEN strpos(session_raw, '｜') > 0 THEN substr(session_raw, 1, strpos(session_raw, '｜') - 1) ELSE session_raw END AS _l,
    CASE WHEN strpos(session_raw, '｜') > 0 THEN substr(session_raw, strpos(session_raw, '｜') + 1) END AS _a
  FROM s6
), s7b AS (
  SELECT *,
    CASE WHEN length(_l) >= 2 THEN substr(_l, 1, 2) END AS city,
    CASE WHEN strpos(_a, '（') > 0 THEN substr(_a, 1, strpos(_a, '（') - 1) ELSE _a END AS session_date,
    CASE WHEN strpos(_a, '（') > 0 THEN substr(_a, strpos(_a, '（') + 1) END AS _r
  FROM s7a
), s7 AS (
  SELECT * EXCLUDE (_l, _a, _r),
    CASE WHEN strpos(_r, '）') > 0 THEN substr(_r, 1, strpos(_r, '）') - 1) ELSE _r END AS weekday,
    CASE WHEN strpos(_r, '）') > 0 THEN substr(_r, strpos(_r, '）') + 1) END AS venue
  FROM s7b
), clean_full AS (
  SELECT * REPLACE (
    CASE venue WHEN '晨星會舘' THEN '晨星會館' WHEN '藍鯨商務旅館' THEN '藍鯨商旅'
               WHEN '光點共享空間二樓' THEN '光點共享空間' WHEN '青松文教中心 ' THEN '青松文教中心'
               ELSE venue END AS venue,
    CASE salary_band WHEN '$30,000~50,000' THEN '$30,000～50,000'
                     WHEN '$50,000~100,000' THEN '$50,000～100,000' ELSE salary_band END AS salary_band)
  FROM s7
), clean AS (
  SELECT row_id, variation, name, phone, email, salary_band, channel, attended, city, session_date, weekday, venue
  FROM clean_full
), long AS (
  SELECT 'variation' AS dimension, variation AS value, attended AS o, occupation AS m FROM clean_full
  UNION ALL SELECT 'salary_band' AS dimension, salary_band AS value, attended AS o, occupation AS m FROM clean_full
  UNION ALL SELECT 'channel' AS dimension, channel AS value, attended AS o, occupation AS m FROM clean_full
  UNION ALL SELECT 'city' AS dimension, city AS value, attended AS o, occupation AS m FROM clean_full
  UNION ALL SELECT 'session_date' AS dimension, session_date AS value, attended AS o, occupation AS m FROM clean_full
  UNION ALL SELECT 'weekday' AS dimension, weekday AS value, attended AS o, occupation AS m FROM clean_full
  UNION ALL SELECT 'venue' AS dimension, venue AS value, attended AS o, occupation AS m FROM clean_full
), cells AS (
  SELECT dimension, value, o, count(m) AS n FROM long WHERE value IS NOT NULL AND o IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT v.dimension, v.value, w.o
  FROM (SELECT DISTINCT dimension, value FROM cells) v JOIN (SELECT DISTINCT dimension, o FROM cells) w ON v.dimension = w.dimension
), filled AS (
  SELECT g.dimension, g.value, g.o, coalesce(c.n, 0) AS n
  FROM grid g LEFT JOIN cells c ON g.dimension = c.dimension AND g.value = c.value AND g.o = c.o
)
SELECT dimension, value, o AS attended, CAST(sum(n) AS BIGINT) AS n
FROM filled GROUP BY GROUPING SETS ((dimension, value, o), (dimension, value), (dimension, o), (dimension))
