WITH issued AS (
    SELECT subject_id, stock_name, count(DISTINCT unique_id) AS source_count
    FROM landed_events WHERE subject_id <> '' AND stock_name <> '' AND unique_id <> ''
    GROUP BY ALL
)
SELECT subject_id, stock_name AS short_name, source_count,
       source_count / sum(source_count) OVER company AS source_share,
       count(*) OVER company AS issuer_count
FROM issued
WINDOW company AS (PARTITION BY subject_id)
QUALIFY row_number() OVER (company ORDER BY source_count DESC, stock_name) = 1
