WITH lists AS (
    SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION ALL
    SELECT company_name, 'h' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), claims AS (
    SELECT event_subject, news_type, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt
    FROM landed_events WHERE event_subject <> ''
    GROUP BY event_subject, news_type
), checked AS (
    SELECT event_subject, news_type,
           EXISTS (FROM lists WHERE company_name = event_subject AND market = 'a') AS in_a,
           EXISTS (FROM lists WHERE company_name = event_subject AND market = 'h') AS in_h,
           row_count, first_dt, last_dt
    FROM claims
)
SELECT * FROM checked WHERE (news_type = 5 AND NOT in_a) OR (news_type = 6 AND NOT in_h)
