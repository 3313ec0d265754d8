WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY event_type) AS type_count
    FROM (
        SELECT DISTINCT subject_id, event_type, strptime(dt, '%Y%m%d')::DATE AS day
        FROM landed_events WHERE subject_id <> '' AND event_type <> ''
    )
)
SELECT a.event_type AS first_type, b.event_type AS next_type,
       count(DISTINCT (a.subject_id, a.day)) AS followed_count, a.type_count AS first_count,
       followed_count / a.type_count AS follow_rate
FROM events a JOIN events b ON a.subject_id = b.subject_id AND b.day - a.day BETWEEN 1 AND 7
GROUP BY a.event_type, b.event_type, a.type_count
