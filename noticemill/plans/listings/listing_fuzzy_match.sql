WITH lists AS (
    SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION ALL
    SELECT company_name, 'h' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), unmatched AS (
    SELECT event_subject, count(*) AS row_count
    FROM landed_events ANTI JOIN lists ON event_subject = company_name
    WHERE event_subject <> ''
    GROUP BY event_subject
), listed AS (
    SELECT DISTINCT company_name FROM lists WHERE company_name <> ''
), subject_cuts AS (
    SELECT event_subject, place,
           left(event_subject, place - 1) || substr(event_subject, place + 1) AS rest
    FROM unmatched, unnest(generate_series(1, length(event_subject))) AS places(place)
    WHERE length(event_subject) <= (SELECT max(length(company_name)) + 1 FROM listed)
), listed_cuts AS (
    SELECT company_name, place,
           left(company_name, place - 1) || substr(company_name, place + 1) AS rest
    FROM listed, unnest(generate_series(1, length(company_name))) AS places(place)
), pairs AS (
    SELECT event_subject, company_name FROM subject_cuts JOIN listed_cuts USING (place, rest)
    UNION SELECT event_subject, company_name FROM subject_cuts JOIN listed ON rest = company_name
    UNION SELECT event_subject, company_name FROM unmatched JOIN listed_cuts ON rest = event_subject
)
SELECT event_subject, company_name, count(*) OVER (PARTITION BY event_subject) AS candidate_count,
       row_count
FROM pairs JOIN unmatched USING (event_subject)
