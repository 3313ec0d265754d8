SELECT dt,
       (row_number() OVER (PARTITION BY dt
                           ORDER BY count(DISTINCT url) DESC, event_type, subject_id))::INT AS rk,
       event_type, subject_id, count(DISTINCT url) AS url_count
FROM landed_events
WHERE subject_id <> '' AND event_type <> '' AND url <> ''
GROUP BY dt, event_type, subject_id
QUALIFY rk <= 20
