-- Blank dates and sessions filled from the row above, across sheets.
WITH n AS (
  SELECT row_id, registered_on, CASE WHEN session_raw IN ('名單型', '活動通') THEN NULL ELSE session_raw END AS session_raw
  FROM registrations
)
SELECT row_id,
       last_value(registered_on IGNORE NULLS) OVER w AS registered_on,
       last_value(session_raw IGNORE NULLS) OVER w AS session_raw
FROM n WINDOW w AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
