SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, news_type,
       count(*) AS row_count, count(*) FILTER (coalesce(url, '') = '') AS no_url_count
FROM (
    SELECT *, time_bucket(INTERVAL 20 MINUTE, pubdate) - to_minutes(unnest([0, 20, 40]))
               AS window_start
    FROM announcements WHERE news_type IN (5, 6) AND pubdate IS NOT NULL
)
GROUP BY window_start, news_type
