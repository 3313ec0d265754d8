WITH grouped AS (
    SELECT dt, 'GG' || id AS id, stock_name AS event_subject_short, event_subject, subject_id,
           CASE news_type WHEN 5 THEN 'A股上市公司' WHEN 6 THEN '港股上市公司' ELSE '' END AS subject_type,
           event_type, related_news_url, news_source
    FROM (
        SELECT dt, event_type, subject_id,
               unnest(first(struct_pack(id, event_subject, stock_name, news_type)
                            ORDER BY id, event_subject, stock_name, news_type)),
               list_sort(list_distinct(list(url))) AS related_news_url,
               list_sort(coalesce(list(unique_id) FILTER (unique_id IS NOT NULL), []))
                   AS news_source
        FROM landed_events
        GROUP BY dt, event_type, subject_id
    )
), snapshots AS (
    SELECT dt,
           (SELECT max(a.dt) FROM listed_a a WHERE a.dt <= landed.dt) AS a_dt,
           (SELECT max(h.dt) FROM listed_h h WHERE h.dt <= landed.dt) AS h_dt
    FROM (SELECT DISTINCT dt FROM landed_events) landed
)
SELECT grouped.* REPLACE (coalesce(nullif(concat_ws(',', a.label, h.label), ''), subject_type)
                          AS subject_type)
FROM grouped JOIN snapshots ON grouped.dt = snapshots.dt
LEFT JOIN (SELECT DISTINCT *, 'A股上市公司' AS label FROM listed_a) a
       ON a.company_name = event_subject AND a.dt = a_dt
LEFT JOIN (SELECT DISTINCT *, '港股上市公司' AS label FROM listed_h) h
       ON h.company_name = event_subject AND h.dt = h_dt
