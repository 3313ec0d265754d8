SELECT *, coalesce(contains(qiye_status, '存续'), false) AS is_live
FROM company_scores
WHERE qiye_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY qiye_id
    ORDER BY is_live DESC, pub_date DESC NULLS LAST, qiye_status DESC NULLS LAST,
             score DESC NULLS LAST
) = 1
