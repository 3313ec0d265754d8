SELECT news_id, count(*) AS row_count,
       count(DISTINCT (stock_name, news_type, url, pubdate)) AS version_count,
       list_concat(if(count(DISTINCT [stock_name]) > 1, ['stock_name'], []),
                   if(count(DISTINCT [news_type]) > 1, ['news_type'], []),
                   if(count(DISTINCT [url]) > 1, ['url'], []),
                   if(count(DISTINCT [pubdate]) > 1, ['pubdate'], [])) AS differing,
       count(DISTINCT strftime(a.pubdate::DATE + (a.pubdate::TIME >= TIME '16:20:00')::INT,
                               '%Y%m%d')) AS run_dates
FROM announcements a
WHERE news_id IS NOT NULL
GROUP BY news_id HAVING count(*) > 1
