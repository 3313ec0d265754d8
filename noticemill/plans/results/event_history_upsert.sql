SELECT event_type, subject_id, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT dt) AS active_days, count(*) AS row_count, min(id) AS first_id
FROM landed_events
GROUP BY event_type, subject_id
