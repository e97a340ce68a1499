-- Canonical acquisition channel of every registration.
SELECT row_id, CASE WHEN session_raw = '名單型' THEN '名單型'
                   WHEN session_raw = '活動通' OR channel IS NULL THEN 'Accupass 活動通'
                   WHEN channel = 'Facebook  社團' THEN 'Facebook 社團' ELSE channel END AS channel_clean
FROM registrations
