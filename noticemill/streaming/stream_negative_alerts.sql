WITH sightings AS (
    SELECT subject_id, created_at::DATE AS alert_date, event_type, min(created_at) AS first_at
    FROM announcement_events
    WHERE subject_id <> '' AND created_at IS NOT NULL
      AND event_type IN (SELECT event_type FROM event_types WHERE event_property = '利空')
    GROUP BY ALL
)
SELECT subject_id, alert_date, list(first_at ORDER BY first_at)[3] AS alert_at,
       list(event_type ORDER BY event_type) AS negative_types
FROM sightings
GROUP BY subject_id, alert_date HAVING count(*) >= 3
