WITH usable AS (
    SELECT qiye_id, qiye_status, try_cast(pub_date AS DATE) AS record_date,
           try_cast(score AS DOUBLE) AS score
    FROM company_scores
    WHERE qiye_id <> ''
      AND regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}')
      AND try_cast(pub_date AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(score, '\d+(\.\d+)?') AND try_cast(score AS DOUBLE) <= 100
), days AS (
    SELECT qiye_id, record_date, bool_or(coalesce(contains(qiye_status, '存续'), false)) AS is_live,
           avg(score) AS score
    FROM usable GROUP BY qiye_id, record_date
)
SELECT dt, event_type, subject_id, record_date, is_live, score
FROM (SELECT DISTINCT dt, event_type, subject_id, strptime(dt, '%Y%m%d')::DATE AS day
      FROM landed_events)
ASOF LEFT JOIN days ON subject_id = qiye_id AND day >= record_date
