SELECT dt, 'GG' || id AS id, event_type, subject_id,
       CASE news_type WHEN 5 THEN 'A股上市公司' WHEN 6 THEN '港股上市公司' ELSE '' END AS subject_type,
       url,
       count(*) OVER same_event AS group_rows,
       count(DISTINCT url) OVER same_event AS group_urls,
       count(unique_id) OVER same_event AS group_sources
FROM landed_events
WINDOW same_event AS (PARTITION BY dt, event_type, subject_id)
