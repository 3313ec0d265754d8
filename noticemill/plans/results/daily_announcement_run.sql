WITH pairs AS (
    SELECT e.auto_inc AS id, a.stock_name, e.event_subject, e.subject_id, a.news_type,
           e.event_object, e.object_id, e.event_type, a.url, e.unique_id, e.search_id,
           strftime(a.pubdate::DATE + (a.pubdate::TIME >= TIME '16:20:00')::INT, '%Y%m%d') AS dt
    FROM announcement_events e JOIN announcements a USING (news_id)
    WHERE a.news_type IN (5, 6)
      AND a.pubdate >= TIMESTAMP '2021-04-29 16:20:00'
      AND a.pubdate < TIMESTAMP '2021-04-30 16:20:00'
), pulled AS (
    SELECT id, news_type,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (id, news_type)), '[\n\r\x01]', '', 'g'), '\N')
    FROM pairs
), grouped AS (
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
        FROM pulled
        GROUP BY dt, event_type, subject_id
    )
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
SELECT grouped.* REPLACE (coalesce(label, subject_type) AS subject_type)
FROM grouped LEFT JOIN labels ON event_subject = company_name
