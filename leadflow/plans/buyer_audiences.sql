-- Combinations of attributes with a higher purchase rate than every wider group.
-- uses: clean_registrations, clean_enrollments
WITH people AS (
  SELECT e.refunded IS NOT DISTINCT FROM '否' AS bought,
         r.variation, r.salary_band, coalesce(r.channel, 'Accupass 活動通') AS channel, r.city, upper(left(p.gender, 1)) AS gender,
         CASE WHEN p.age BETWEEN 1 AND 29 THEN 'under 30' WHEN p.age BETWEEN 30 AND 50 THEN '30-50' WHEN p.age BETWEEN 51 AND 120 THEN 'over 50' END AS age_band,
         CASE WHEN p.technical THEN 'yes' WHEN NOT p.technical THEN 'no' END AS technical
  FROM clean_registrations r
  LEFT JOIN clean_enrollments e ON r.phone IS NOT DISTINCT FROM e.phone
  LEFT JOIN profiles p ON coalesce(r.phone, 'ya') = p.phone
), known AS (
  SELECT bought, COLUMNS(* EXCLUDE bought) FROM (SELECT bought, coalesce(COLUMNS(* EXCLUDE bought), 'unknown') FROM people)
), g AS (
  SELECT variation, salary_band, channel, city, gender, age_band, technical, count(*) AS n, count(*) FILTER (WHERE bought) AS b
  FROM known GROUP BY CUBE (variation, salary_band, channel, city, gender, age_band, technical)
), big AS (
  SELECT *, concat_ws(' & ', 'variation=' || variation, 'salary_band=' || salary_band, 'channel=' || channel, 'city=' || city,
                      'gender=' || gender, 'age_band=' || age_band, 'technical=' || technical) AS audience
  FROM g
  WHERE n * 20 >= (SELECT count(*) FROM people)
    AND NOT list_has_any([variation, salary_band, channel, city, gender, age_band, technical], ['Unknown', 'unknown'])
)
SELECT audience, n, b AS n_bought, floor((b * 20000 + n) / (n * 2)) / 100.0 AS bought_pct,
       (b / n) / (SELECT count(*) FILTER (WHERE bought) / count(*) FROM people) AS lift
FROM big a
WHERE audience <> '' AND NOT EXISTS (
  SELECT 1 FROM big w
  WHERE w.audience <> a.audience AND w.b * a.n >= a.b * w.n
    AND coalesce(w.variation = a.variation, w.variation IS NULL) AND coalesce(w.salary_band = a.salary_band, w.salary_band IS NULL)
    AND coalesce(w.channel = a.channel, w.channel IS NULL) AND coalesce(w.city = a.city, w.city IS NULL)
    AND coalesce(w.gender = a.gender, w.gender IS NULL) AND coalesce(w.age_band = a.age_band, w.age_band IS NULL)
    AND coalesce(w.technical = a.technical, w.technical IS NULL))
