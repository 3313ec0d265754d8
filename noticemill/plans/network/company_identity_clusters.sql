WITH RECURSIVE names AS (
    SELECT DISTINCT subject_id, event_subject FROM landed_events
    WHERE subject_id <> '' AND event_subject <> ''
), ties AS (
    SELECT a.subject_id AS src, b.subject_id AS dst FROM names a JOIN names b USING (event_subject)
), labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM ties
    UNION ALL
    SELECT dst, min(l.label)
    FROM labels l JOIN ties ON l.node = src JOIN recurring.labels known ON known.node = dst
    WHERE l.label < known.label
    GROUP BY dst
), clusters AS (
    SELECT label, count(DISTINCT subject_id) AS id_count,
           count(DISTINCT event_subject) AS name_count
    FROM names JOIN labels ON node = subject_id
    GROUP BY label
)
SELECT node AS subject_id, label AS canonical_id, id_count, name_count
FROM labels JOIN clusters USING (label)
