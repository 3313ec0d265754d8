WITH RECURSIVE links AS (
    SELECT DISTINCT qiye_id, parent_id FROM company_groups WHERE qiye_id <> '' AND parent_id <> ''
), ties AS (
    SELECT qiye_id AS src, parent_id AS dst FROM links UNION SELECT parent_id, qiye_id FROM links
), labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM ties
    UNION ALL
    SELECT dst, min(l.label)
    FROM labels l JOIN ties ON l.node = src JOIN recurring.labels known ON known.node = dst
    WHERE l.label < known.label
    GROUP BY dst
), events AS (
    SELECT dt, event_type, subject_id, object_id, count(DISTINCT unique_id) AS source_count
    FROM landed_events WHERE subject_id <> object_id
    GROUP BY ALL
)
SELECT dt, event_type, subject_id, object_id, s.label AS group_id,
       CASE WHEN up.qiye_id IS NOT NULL AND down.qiye_id IS NOT NULL THEN 'cross_holding'
            WHEN up.qiye_id IS NOT NULL THEN 'owner'
            WHEN down.qiye_id IS NOT NULL THEN 'subsidiary'
            ELSE 'affiliate' END AS object_role,
       source_count
FROM events
JOIN labels s ON s.node = subject_id
JOIN labels o ON o.node = object_id AND o.label = s.label
LEFT JOIN links up ON up.qiye_id = subject_id AND up.parent_id = object_id
LEFT JOIN links down ON down.qiye_id = object_id AND down.parent_id = subject_id
