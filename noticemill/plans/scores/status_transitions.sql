WITH days AS (
    SELECT qiye_id, try_cast(pub_date AS DATE) AS change_date,
           bool_or(contains(qiye_status, '存续')) AS live
    FROM company_scores
    WHERE qiye_id <> '' AND qiye_status <> ''
      AND regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}')
      AND try_cast(pub_date AS DATE) >= DATE '0001-01-01'
    GROUP BY ALL
)
SELECT qiye_id, change_date, lag(change_date) OVER in_order AS previous_date,
       if(live, 'reopened', 'closed') AS direction
FROM days
WINDOW in_order AS (PARTITION BY qiye_id ORDER BY change_date)
QUALIFY live <> lag(live) OVER in_order
