WITH lists AS (
    SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION ALL
    SELECT company_name, 'h' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), mentions AS (
    SELECT news_id, company_name, count(*) AS line_count, min(line_no) AS first_line_no
    FROM announcement_lines
    JOIN (SELECT DISTINCT company_name FROM lists WHERE company_name <> '')
        ON contains(line_text, company_name)
    GROUP BY news_id, company_name
)
SELECT *,
       EXISTS (FROM announcement_events e
               WHERE e.news_id = mentions.news_id
               AND company_name IN (event_subject, event_object)) AS has_event
FROM mentions
