WITH usable AS (
    SELECT qiye_id, qiye_status, try_cast(pub_date AS DATE) AS record_date,
           try_cast(score AS DOUBLE) AS score
    FROM company_scores
    WHERE qiye_id <> ''
      AND regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}')
      AND try_cast(pub_date AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(score, '\d+(\.\d+)?') AND try_cast(score AS DOUBLE) <= 100
), around AS (
    SELECT event_type,
           avg(score) FILTER (day - record_date BETWEEN 1 AND 30) AS earlier,
           avg(score) FILTER (record_date - day BETWEEN 1 AND 30) AS later
    FROM (SELECT DISTINCT subject_id, event_type, strptime(dt, '%Y%m%d')::DATE AS day
          FROM landed_events)
    JOIN usable ON subject_id = qiye_id
    GROUP BY subject_id, event_type, day
)
SELECT event_type, count(*) AS event_count, avg(earlier) AS mean_before, avg(later) AS mean_after
FROM around
WHERE event_type IS NOT NULL AND earlier IS NOT NULL AND later IS NOT NULL
GROUP BY event_type
