SELECT dt, event_type, subject_id, coalesce(event_property, '') AS event_property,
       count(DISTINCT id) AS event_repeat_count
FROM landed_events LEFT JOIN event_types USING (event_type)
GROUP BY ALL
