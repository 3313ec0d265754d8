WITH days AS (
    SELECT subject_id, dt, strptime(dt, '%Y%m%d')::DATE AS day,
           count(DISTINCT unique_id) AS source_count
    FROM landed_events WHERE subject_id <> '' AND unique_id <> ''
    GROUP BY subject_id, dt
)
SELECT d.subject_id, d.dt, d.source_count, coalesce(sum(p.source_count), 0)::BIGINT AS prior_count
FROM days d LEFT JOIN days p ON p.subject_id = d.subject_id AND d.day - p.day BETWEEN 1 AND 14
WHERE d.day >= (SELECT min(strptime(dt, '%Y%m%d')::DATE) + 14 FROM landed_events)
GROUP BY d.subject_id, d.dt, d.source_count
HAVING d.source_count >= 5 AND 14 * d.source_count > 3 * prior_count
