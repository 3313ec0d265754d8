WITH counts AS (
    SELECT strptime(dt, '%Y%m%d')::DATE AS day, count(*) AS landed
    FROM landed_events WHERE dt <= '20210429' GROUP BY dt
), calendar AS (
    SELECT unnest(generate_series(coalesce(min(day), DATE '2021-04-29'), DATE '2021-04-29',
                                  INTERVAL 1 DAY))::DATE AS day
    FROM counts
), compared AS (
    SELECT c.day, landed,
           (SELECT median(e.landed) FROM counts e WHERE c.day - e.day IN (7, 14, 21, 28)) AS usual
    FROM calendar c LEFT JOIN counts USING (day)
)
SELECT strftime(day, '%Y%m%d') AS dt, coalesce(landed, 0) AS row_count, usual AS usual_count,
       CASE WHEN landed IS NULL THEN 'missing' WHEN usual IS NULL THEN 'no_baseline'
            WHEN landed < usual / 2 THEN 'low' WHEN landed > usual * 2 THEN 'high'
            ELSE 'ok' END AS verdict
FROM compared
