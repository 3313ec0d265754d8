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
        FROM landed_events WHERE dt = (SELECT max(dt) FROM landed_events)
        GROUP BY dt, event_type, subject_id
    )
)
SELECT id, event_subject_short, event_subject, subject_id, subject_type,
       '' AS subject_ass_public_company, '' AS with_event_subject_relation,
       '' AS event_object_short, '' AS event_object, '' AS object_id, '' AS object_type,
       '' AS object_ass_public_company, '' AS with_event_object_relation,
       event_type, '' AS event_property, '' AS event_repeat_count, '公告' AS source_type,
       concat('[', array_to_string(related_news_url, ', '), ']') AS related_news_url,
       concat('[', array_to_string(news_source, ', '), ']') AS news_source, '' AS event_main
FROM grouped
