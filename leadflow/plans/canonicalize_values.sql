-- Canonical venue, salary band and course plan per source row.
WITH s7a AS (
  SELECT *,
    CASE WHEN strpos(session_raw, '｜') > 0 THEN substr(session_raw, 1, strpos(session_raw, '｜') - 1) ELSE session_raw END AS _l,
    CASE WHEN strpos(session_raw, '｜') > 0 THEN substr(session_raw, strpos(session_raw, '｜') + 1) END AS _a
  FROM registrations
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
)
SELECT 'registrations' AS source, row_id, 'venue' AS "column",
       CASE venue WHEN '晨星會舘' THEN '晨星會館' WHEN '藍鯨商務旅館' THEN '藍鯨商旅'
                  WHEN '光點共享空間二樓' THEN '光點共享空間' WHEN '青松文教中心 ' THEN '青松文教中心' ELSE venue END AS value
FROM s7
UNION ALL
SELECT 'registrations', row_id, 'salary_band',
       CASE salary_band WHEN '$30,000~50,000' THEN '$30,000～50,000' WHEN '$50,000~100,000' THEN '$50,000～100,000' ELSE salary_band END
FROM registrations
UNION ALL
SELECT 'enrollments', row_id, 'course_plan', CASE WHEN course_plan = '白金升級VIP' THEN 'VIP鑽石尊爵' ELSE course_plan END
FROM enrollments
