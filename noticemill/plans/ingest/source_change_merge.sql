WITH stored AS (
    SELECT id, event_type, subject_id, event_subject
    FROM landed_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
                               ORDER BY dt DESC, event_type, subject_id, event_subject) = 1
), offered AS (
    SELECT auto_inc AS id,
           regexp_replace(event_type, '[\n\r\x01]', '', 'g') AS event_type,
           regexp_replace(subject_id, '[\n\r\x01]', '', 'g') AS subject_id,
           regexp_replace(event_subject, '[\n\r\x01]', '', 'g') AS event_subject
    FROM announcement_events
)
SELECT offered.*,
       CASE WHEN stored.id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM offered THEN 'updated'
            ELSE 'kept' END AS last_change
FROM offered LEFT JOIN stored ON stored.id = offered.id
UNION ALL
SELECT *, 'kept' FROM stored WHERE coalesce(id < (SELECT min(id) FROM offered), true)
