WITH RECURSIVE deals AS (
    SELECT DISTINCT subject_id AS src, object_id AS dst FROM landed_events
    WHERE subject_id <> '' AND object_id <> '' AND subject_id <> object_id
), companies AS (
    SELECT company_id, count(*) FILTER (NOT leaves) AS in_links,
           count(*) FILTER (leaves) AS out_links,
           count(*) OVER () AS n
    FROM (SELECT src AS company_id, true AS leaves FROM deals UNION ALL SELECT dst, false
          FROM deals)
    GROUP BY company_id
), ranks AS (
    SELECT *, 1 / n AS influence, 0 AS iteration FROM companies
    UNION ALL
    SELECT company_id, in_links, out_links, n,
           0.15 / n + 0.85 * (coalesce(received,
                                       0) + sum(if(out_links = 0, influence, 0)) OVER () / n),
           iteration + 1
    FROM ranks LEFT JOIN (
        SELECT dst, sum(influence / out_links) AS received
        FROM ranks JOIN deals ON src = company_id GROUP BY dst
    ) ON dst = company_id
    WHERE iteration < 20
)
SELECT company_id, in_links, out_links, influence FROM ranks WHERE iteration = 20
