SELECT a.news_id, pubdate, auto_inc, date_diff('second', pubdate, created_at) AS delay_seconds
FROM announcements a
LEFT JOIN announcement_events e
       ON e.news_id = a.news_id AND created_at BETWEEN pubdate AND pubdate + INTERVAL 24 HOUR
WHERE news_type IN (5, 6) AND a.news_id IS NOT NULL AND pubdate IS NOT NULL
