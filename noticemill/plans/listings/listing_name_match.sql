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
    SELECT company_name, string_agg(DISTINCT market, ',' ORDER BY market) AS markets
    FROM lists GROUP BY company_name
), characters AS (
    SELECT name, place, unicode(name[place]) AS code,
           CASE WHEN code BETWEEN 65281 AND 65374 THEN code - 65248 ELSE code END AS narrow
    FROM (SELECT event_subject AS name FROM unmatched UNION SELECT company_name FROM listed),
         unnest(generate_series(1, length(name))) AS places(place)
), forms AS (
    SELECT name,
           string_agg(chr(CASE WHEN narrow BETWEEN 65 AND 90 THEN narrow + 32 ELSE narrow END), ''
                      ORDER BY place) AS normal_name
    FROM characters WHERE code NOT IN (9, 32, 160, 12288)
    GROUP BY name
)
SELECT event_subject, company_name, s.normal_name, markets, row_count
FROM unmatched JOIN forms s ON s.name = event_subject
JOIN forms c ON c.normal_name = s.normal_name
JOIN listed ON c.name = company_name
