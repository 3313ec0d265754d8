WITH usable AS (
    SELECT qiye_id, qiye_status, try_cast(pub_date AS DATE) AS record_date,
           try_cast(score AS DOUBLE) AS score
    FROM company_scores
    WHERE qiye_id <> ''
      AND regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}')
      AND try_cast(pub_date AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(score, '\d+(\.\d+)?') AND try_cast(score AS DOUBLE) <= 100
), companies AS (
    SELECT qiye_id, count(*) AS record_count, min(record_date) AS first_date,
           max(record_date) AS last_date, avg(score) AS avg_score, median(score) AS median_score,
           last(score ORDER BY record_date, score) AS latest_score
    FROM usable GROUP BY qiye_id
)
SELECT *, (rank() OVER (ORDER BY latest_score) - 1) / count(*) OVER () AS standing FROM companies
