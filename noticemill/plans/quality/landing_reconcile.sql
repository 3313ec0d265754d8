WITH pairs AS (
    SELECT e.auto_inc AS id, a.stock_name, e.event_subject, e.subject_id, a.news_type,
           e.event_object, e.object_id, e.event_type, a.url, e.unique_id, e.search_id,
           strftime(a.pubdate::DATE + (a.pubdate::TIME >= TIME '16:20:00')::INT, '%Y%m%d') AS dt
    FROM announcement_events e JOIN announcements a USING (news_id)
    WHERE a.news_type IN (5, 6)
      AND a.pubdate >= TIMESTAMP '2021-04-27 16:20:00'
      AND a.pubdate < TIMESTAMP '2021-04-29 16:20:00'
), pulled AS (
    SELECT id, news_type,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (id, news_type)), '[\n\r\x01]', '', 'g'), '\N')
    FROM pairs
), sides AS (
    SELECT dt, id, struct_pack(subject_id, event_type, news_type) AS content, true AS expected
    FROM pulled
    UNION ALL
    SELECT dt, id, struct_pack(subject_id, event_type, news_type), false
    FROM landed_events WHERE dt IN ('20210428', '20210429') AND id IS NOT NULL
)
SELECT dt, id,
       CASE WHEN bool_and(expected) THEN 'missing'
            WHEN NOT bool_or(expected) THEN 'withdrawn'
            WHEN list_sort(list(DISTINCT content) FILTER (expected))
                 IS DISTINCT FROM list_sort(list(DISTINCT content) FILTER (NOT expected))
                     THEN 'changed'
       END AS finding,
       count(*) FILTER (expected) AS expected_rows, count(*) FILTER (NOT expected) AS landed_rows
FROM sides
GROUP BY dt, id HAVING finding IS NOT NULL
