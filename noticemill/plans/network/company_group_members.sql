WITH RECURSIVE ties AS (
    SELECT qiye_id AS src, parent_id AS dst FROM company_groups WHERE qiye_id <> ''
    UNION SELECT parent_id, qiye_id FROM company_groups WHERE parent_id <> ''
), labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM ties
    UNION ALL
    SELECT dst, min(l.label)
    FROM labels l JOIN ties ON l.node = src JOIN recurring.labels known ON known.node = dst
    WHERE l.label < known.label
    GROUP BY dst
)
SELECT node AS qiye_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM labels
