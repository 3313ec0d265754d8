WITH characters AS (
    SELECT name, place, unicode(name[place]) AS code,
           CASE WHEN code BETWEEN 65281 AND 65374 THEN code - 65248 ELSE code END AS narrow
    FROM (SELECT DISTINCT event_subject AS name FROM landed_events),
         unnest(generate_series(1, length(name))) AS places(place)
), forms AS (
    SELECT name,
           string_agg(chr(CASE WHEN narrow BETWEEN 65 AND 90 THEN narrow + 32 ELSE narrow END), ''
                      ORDER BY place) AS form
    FROM characters WHERE code NOT IN (9, 32, 160, 12288)
    GROUP BY name
), evidence AS (
    SELECT form, subject_id, count(*) AS evidence_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY form) AS evidence_share
    FROM landed_events JOIN forms ON name = event_subject
    WHERE subject_id <> ''
    GROUP BY form, subject_id
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, subject_id) = 1
), without_id AS (
    SELECT event_subject, count(*) AS row_count FROM landed_events
    WHERE event_subject <> '' AND coalesce(subject_id, '') = ''
    GROUP BY event_subject
)
SELECT event_subject, row_count, subject_id, evidence_rows, evidence_share
FROM without_id LEFT JOIN forms ON name = event_subject LEFT JOIN evidence USING (form)
