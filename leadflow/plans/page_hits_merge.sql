-- One row per distinct hit.
SELECT DISTINCT * FROM page_hits
