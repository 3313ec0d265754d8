SELECT subject_id, event_subject, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt,
       row_number() OVER (PARTITION BY subject_id ORDER BY count(*) DESC, event_subject) = 1
           AS is_main
FROM landed_events
WHERE subject_id <> '' AND event_subject <> ''
GROUP BY subject_id, event_subject
