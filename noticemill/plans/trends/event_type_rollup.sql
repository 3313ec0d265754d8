SELECT CASE grouping(dt, event_property, event_type)
            WHEN 0 THEN 'type' WHEN 1 THEN 'property' WHEN 3 THEN 'date' ELSE 'total' END AS grain,
       dt, event_property, event_type, count(*) AS row_count, count(DISTINCT event) AS event_count,
       count(DISTINCT nullif(subject_id, '')) AS company_count
FROM (
    SELECT dt, coalesce(event_property, '') AS event_property, event_type, subject_id,
           (dt, event_type, subject_id) AS event
    FROM landed_events LEFT JOIN event_types USING (event_type)
)
GROUP BY ROLLUP (dt, event_property, event_type) HAVING count(*) > 0
