WITH entries AS (
    SELECT 'a' AS market, * FROM listed_a UNION SELECT 'h', * FROM listed_h
), snapshots AS (
    SELECT *, row_number() OVER in_order AS number, lead(dt) OVER in_order AS next_dt
    FROM (SELECT DISTINCT market, dt FROM entries)
    WINDOW in_order AS (PARTITION BY market ORDER BY dt)
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY market, company_name ORDER BY dt) AS run
    FROM entries JOIN snapshots USING (market, dt)
    WHERE company_name IS NOT NULL
)
SELECT market, company_name, min(dt) AS valid_from, last(next_dt ORDER BY dt) AS valid_to,
       count(*)::INT AS snapshot_count
FROM runs
GROUP BY market, company_name, run
