WITH found AS (
    SELECT search_id, nullif(unique_id, '') AS source, (dt, event_type, subject_id) AS event
    FROM landed_events WHERE search_id <> ''
)
SELECT search_id, count(DISTINCT source) AS source_count, count(DISTINCT event) AS event_count,
       count(DISTINCT event) FILTER (searches = 1) AS sole_count,
       count(DISTINCT event) / (SELECT count(DISTINCT event) FROM found) AS event_share
FROM (SELECT *, count(DISTINCT search_id) OVER (PARTITION BY event) AS searches FROM found)
GROUP BY search_id
