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
), top_records AS (
    SELECT qiye_id, coalesce(contains(qiye_status, '存续'), false) AS is_live,
           CASE WHEN regexp_full_match(score, '\d+(\.\d+)?') AND try_cast(score AS DOUBLE) <= 100
                THEN try_cast(score AS DOUBLE) END AS points
    FROM company_scores
    QUALIFY row_number() OVER (
        PARTITION BY qiye_id
        ORDER BY is_live DESC, pub_date DESC NULLS LAST, qiye_status DESC NULLS LAST,
                 score DESC NULLS LAST
    ) = 1
)
SELECT label AS group_id, count(*) AS group_size, count(qiye_id) AS recorded_count,
       count(*) FILTER (is_live) AS live_count, count(points) AS scored_count,
       avg(points) AS avg_score, min(points) AS weakest_score,
       first(node ORDER BY points, node) FILTER (points IS NOT NULL) AS weakest_id
FROM labels LEFT JOIN top_records ON qiye_id = node
GROUP BY label
