WITH grouped AS (
    SELECT dt, event_type, subject_id, object_id,
           unnest(first(struct_pack(id, event_subject, event_object)
                        ORDER BY id, event_subject, event_object)),
           list_sort(list_distinct(list(url))) AS related_news_url
    FROM landed_events WHERE object_id <> ''
    GROUP BY dt, event_type, subject_id, object_id
), lists AS (
    SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION ALL
    SELECT company_name, 'h' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), labels AS (
    SELECT company_name,
           concat_ws(',', max(CASE market WHEN 'a' THEN 'A股上市公司' END),
                          max(CASE market WHEN 'h' THEN '港股上市公司' END)) AS label
    FROM lists GROUP BY company_name
)
SELECT dt, event_type, subject_id, object_id, 'GG' || id AS id, event_subject, event_object,
       coalesce(s.label, '') AS subject_type, coalesce(o.label, '') AS object_type, related_news_url
FROM grouped
LEFT JOIN labels s ON s.company_name = event_subject
LEFT JOIN labels o ON o.company_name = event_object
