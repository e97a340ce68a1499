-- Sentinel sessions nulled, with the channel they imply.
WITH c AS (
  SELECT row_id, session_raw, CASE WHEN session_raw = '名單型' THEN '名單型'
                   WHEN session_raw = '活動通' OR channel IS NULL THEN 'Accupass 活動通'
                   WHEN channel = 'Facebook  社團' THEN 'Facebook 社團' ELSE channel END AS channel
  FROM registrations
)
SELECT row_id, CASE WHEN session_raw IN ('名單型', '活動通') THEN NULL ELSE session_raw END AS session_raw,
       CASE WHEN session_raw IN ('名單型', '活動通') AND channel = session_raw THEN NULL ELSE channel END AS channel
FROM c
