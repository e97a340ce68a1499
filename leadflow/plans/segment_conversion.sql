-- Attendance and purchase by age band and technical background.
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
), e1 AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (
    PARTITION BY student_id, name, email, contact_phone, line_id, enrolled_on, course_plan, refunded ORDER BY row_id) = 1
), e2 AS (
  SELECT * FROM e1 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id) = 1
), enr AS (
  SELECT row_id, student_id, name, email, contact_phone AS phone, line_id, enrolled_on, course_plan, refunded
  FROM e2 QUALIFY row_number() OVER (PARTITION BY contact_phone ORDER BY row_id) = 1
), cj AS (
  SELECT coalesce(r.phone, e.phone) AS phone, r.variation, r.salary_band, r.channel, r.attended,
         r.city, r.session_date, r.weekday, r.venue, e.course_plan, e.refunded
  FROM clean r FULL OUTER JOIN enr e ON r.phone IS NOT DISTINCT FROM e.phone
), cust AS (
  SELECT coalesce(phone, 'ya') AS phone, coalesce(variation, 'Unknown') AS variation,
         coalesce(salary_band, 'Unknown') AS salary_band, coalesce(channel, 'Accupass 活動通') AS channel,
         attended, city, session_date, weekday, venue,
         CASE WHEN course_plan = '白金升級VIP' THEN 'VIP鑽石尊爵' ELSE course_plan END AS course_plan,
         refunded, CASE WHEN refunded = '否' THEN '有買' ELSE '沒買' END AS bought
  FROM cj
), j AS (
  SELECT c.*, CASE WHEN p.age BETWEEN 1 AND 29 THEN 'under 30' WHEN p.age BETWEEN 30 AND 50 THEN '30-50'
                   WHEN p.age BETWEEN 51 AND 120 THEN 'over 50' ELSE 'unknown' END AS age_band,
              CASE WHEN p.technical THEN 'yes' WHEN NOT p.technical THEN 'no' ELSE 'unknown' END AS technical
  FROM cust c LEFT JOIN profiles p ON c.phone = p.phone
), a AS (
  SELECT age_band, technical, count(*) AS n, count(*) FILTER (WHERE attended = '是') AS n_attended,
         count(*) FILTER (WHERE bought = '有買') AS n_bought FROM j GROUP BY ALL
)
SELECT age_band, technical, CAST(n AS BIGINT) AS n, CAST(n_attended AS BIGINT) AS n_attended, CAST(n_bought AS BIGINT) AS n_bought, CASE WHEN (n) > 0 THEN floor((20000 * (n_attended) + (n)) / (2 * (n))) / 100.0 END AS attended_pct, CASE WHEN (n) > 0 THEN floor((20000 * (n_bought) + (n)) / (2 * (n))) / 100.0 END AS bought_pct FROM a
