WITH RECURSIVE deals AS (
    SELECT DISTINCT subject_id AS src, object_id AS dst FROM landed_events
    WHERE subject_id <> '' AND object_id <> '' AND subject_id <> object_id
), ties AS (
    SELECT src, dst FROM deals UNION SELECT dst, src FROM deals
), reached(company_id, hops, closed_id) USING KEY (company_id) AS (
    SELECT qiye_id, 0, qiye_id FROM company_scores WHERE qiye_id <> ''
    GROUP BY qiye_id HAVING NOT bool_or(contains(qiye_status, '存续'))
    UNION ALL
    SELECT dst, min(r.hops) + 1, min(r.closed_id)
    FROM reached r JOIN ties ON src = r.company_id
    ANTI JOIN recurring.reached known ON known.company_id = dst
    GROUP BY dst
)
SELECT * FROM reached
