SELECT auto_inc, count(a.news_id) AS announcement_rows,
       count(pubdate) FILTER (news_type IN (5, 6)) AS pulled_rows,
       CASE WHEN e.news_id IS NULL THEN 'no_news_id'
            WHEN announcement_rows = 0 THEN 'no_announcement'
            WHEN count(*) FILTER (news_type IN (5, 6)) = 0 THEN 'other_news_type'
            WHEN pulled_rows = 0 THEN 'no_pubdate'
            WHEN pulled_rows = 1 THEN 'pulled'
            ELSE 'multiplied' END AS outcome
FROM announcement_events e LEFT JOIN announcements a ON e.news_id = a.news_id
GROUP BY auto_inc, e.news_id
