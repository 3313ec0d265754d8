WITH reports AS (
    SELECT subject_id, event_type, dt, url, strptime(dt, '%Y%m%d')::DATE AS day
    FROM landed_events WHERE subject_id <> '' AND event_type <> ''
), starts AS (
    SELECT * FROM (SELECT DISTINCT subject_id, event_type, day FROM reports)
    QUALIFY coalesce(day - lag(day) OVER (PARTITION BY subject_id, event_type ORDER BY day) > 3,
                     true)
)
SELECT r.subject_id, r.event_type, min(dt) AS start_dt, max(dt) AS end_dt,
       count(DISTINCT dt) AS active_days, count(DISTINCT url) AS url_count
FROM reports r
ASOF JOIN starts s ON r.subject_id = s.subject_id AND r.event_type = s.event_type AND r.day >= s.day
GROUP BY r.subject_id, r.event_type, s.day
