WITH sides AS (
    SELECT 'old' AS side, id, news_type, event_type, subject_id, event_subject, stock_name, url,
           unique_id
    FROM landed_events WHERE dt = '20210429'
    UNION ALL BY NAME
    SELECT 'new' AS side, auto_inc AS id, news_type,
           nullif(regexp_replace(
               COLUMNS('^(event_type|subject_id|event_subject|stock_name|url|unique_id)$'),
               '[\n\r\x01]', '', 'g'), '\N')
    FROM announcement_events JOIN announcements USING (news_id)
    WHERE news_type IN (5, 6)
      AND pubdate >= TIMESTAMP '2021-04-28 16:20:00' AND pubdate < TIMESTAMP '2021-04-29 16:20:00'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, event_type, subject_id, unique_id) AS copy
    FROM sides
), grouped AS (
    SELECT side, event_type, subject_id, 'GG' || min(id) AS first_id, count(*) AS row_count,
           first((id, event_subject, stock_name, CASE WHEN news_type IN (5, 6) THEN news_type END)
                 ORDER BY id, event_subject, stock_name, news_type) AS heading,
           list_distinct(list(url)) AS urls,
           list_distinct(list(copy || ' ' || unique_id)) AS sources
    FROM numbered GROUP BY side, event_type, subject_id
), compared AS (
    SELECT '20210429' AS dt, coalesce(d.event_type, r.event_type) AS event_type,
           coalesce(d.subject_id, r.subject_id) AS subject_id,
           CASE WHEN d.side IS NULL THEN 'added' WHEN r.side IS NULL THEN 'dropped'
                ELSE 'revised' END AS change,
           d.first_id AS old_id, r.first_id AS new_id,
           coalesce(d.row_count, 0) AS old_rows, coalesce(r.row_count, 0) AS new_rows,
           len(list_distinct(list_concat(d.urls, r.urls))) - coalesce(len(d.urls), 0)
               AS links_added,
           len(list_distinct(list_concat(d.urls, r.urls))) - coalesce(len(r.urls), 0)
               AS links_removed,
           len(list_distinct(list_concat(d.sources, r.sources))) - coalesce(len(d.sources), 0)
               AS sources_added,
           len(list_distinct(list_concat(d.sources, r.sources))) - coalesce(len(r.sources), 0)
               AS sources_removed,
           change = 'revised' AND d.heading IS DISTINCT FROM r.heading AS heading_changed
    FROM (FROM grouped WHERE side = 'old') d FULL JOIN (FROM grouped WHERE side = 'new') r
      ON d.event_type IS NOT DISTINCT FROM r.event_type
     AND d.subject_id IS NOT DISTINCT FROM r.subject_id
)
SELECT * FROM compared
WHERE change <> 'revised' OR heading_changed
   OR links_added + links_removed + sources_added + sources_removed > 0
