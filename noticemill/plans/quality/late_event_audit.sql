WITH events AS (
    SELECT DISTINCT auto_inc, created_at,
           strftime(a.pubdate::DATE + (a.pubdate::TIME >= TIME '16:20:00')::INT, '%Y%m%d') AS dt
    FROM announcement_events JOIN announcements a USING (news_id)
    WHERE news_type IN (5, 6) AND pubdate IS NOT NULL AND created_at IS NOT NULL
), timed AS (
    SELECT dt, date_diff('second', strptime(dt || ' 16:20', '%Y%m%d %H:%M'), created_at) AS overdue
    FROM events
)
SELECT dt, count(*) AS event_count, count(*) FILTER (overdue >= 0) AS late_count,
       late_count / event_count AS late_share,
       max(overdue) FILTER (overdue >= 0) AS max_late_seconds
FROM timed GROUP BY dt
