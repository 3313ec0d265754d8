SELECT dt, event_type, subject_id,
       row_number() OVER (event ORDER BY url) AS position, count(*) OVER event AS link_count,
       url, count(*) AS row_count, 'GG' || min(id) AS first_id
FROM landed_events WHERE url IS NOT NULL
GROUP BY dt, event_type, subject_id, url
WINDOW event AS (PARTITION BY dt, event_type, subject_id)
