-- Days from a lead's first seminar to the enrollment, by channel.
-- uses: clean_enrollments, assign_channel
WITH r AS (
  SELECT row_id, phone, channel_clean, CASE WHEN session_raw NOT IN ('名單型', '活動通') THEN session_raw END AS session_raw
  FROM registrations JOIN assign_channel USING (row_id) WHERE session_raw IS NULL OR NOT contains(session_raw, '5/5')
), f AS (
  SELECT row_id, phone, channel_clean, last_value(session_raw IGNORE NULLS) OVER (ORDER BY row_id ROWS UNBOUNDED PRECEDING) AS label FROM r
), d AS (
  SELECT *, try_strptime('2018/' || trim(split_part(split_part(label, '｜', 2), '（', 1)), '%Y/%m/%d')::DATE AS seminar_day FROM f
), s AS (
  SELECT * FROM d WHERE seminar_day IS NOT NULL AND phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY seminar_day, row_id) = 1
), l AS (
  SELECT channel_clean AS channel, date_diff('day', seminar_day, enrolled_on) AS days FROM s JOIN clean_enrollments USING (phone)
)
SELECT channel, count(*) AS n_leads, count(*) FILTER (WHERE days < 0) AS n_before,
       avg(days) FILTER (WHERE days >= 0) AS mean_days, median(days) FILTER (WHERE days >= 0) AS median_days
FROM l GROUP BY channel
