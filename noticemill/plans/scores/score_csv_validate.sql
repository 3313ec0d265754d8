WITH typed AS (
    SELECT *, coalesce(contains(qiye_status, '存续'), false) AS is_live,
           CASE WHEN pub_date NOT LIKE '0000%' AND regexp_full_match(
                    pub_date, '\d{4}(-\d\d-\d\d|\d{4}|/\d\d?/\d\d?|年\d\d?月\d\d?日)')
                THEN try_strptime(pub_date, ['%Y-%m-%d', '%Y%m%d', '%Y/%m/%d', '%Y年%m月%d日'])::DATE
           END AS record_date,
           CASE WHEN regexp_full_match(score, '\d+(\.\d+)?') AND try_cast(score AS DOUBLE) <= 100
                THEN try_cast(score AS DOUBLE)
           END AS score_value
    FROM company_scores
)
SELECT *, list_concat(if(qiye_id <> '', [], ['no_id']),
                      if(record_date IS NULL, ['bad_date'], []),
                      if(score_value IS NULL, ['bad_score'], [])) AS problems
FROM typed
