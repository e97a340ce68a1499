-- One row per distinct hit, from the stream.
SELECT DISTINCT * FROM page_hits
