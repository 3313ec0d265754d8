WITH unknown AS (
    SELECT event_type, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt
    FROM landed_events ANTI JOIN event_types USING (event_type)
    WHERE event_type <> ''
    GROUP BY event_type
), characters AS (
    SELECT name, place, unicode(name[place]) AS code,
           CASE WHEN code BETWEEN 65281 AND 65374 THEN code - 65248 ELSE code END AS narrow
    FROM (SELECT event_type AS name FROM unknown UNION SELECT event_type FROM event_types),
         unnest(generate_series(1, length(name))) AS places(place)
), forms AS (
    SELECT name,
           string_agg(chr(CASE WHEN narrow BETWEEN 65 AND 90 THEN narrow + 32 ELSE narrow END), ''
                      ORDER BY place) AS form
    FROM characters WHERE code NOT IN (9, 32, 160, 12288)
    GROUP BY name
), variants AS (
    SELECT name, form, place, form[:place - 1] || form[place + 1:] AS shortened
    FROM forms, unnest(generate_series(1, length(form))) AS places(place)
), candidates AS (
    SELECT u.name AS event_type, k.name AS suggested_type,
           CASE WHEN u.form = k.form THEN 'spelling' ELSE 'typo' END AS reason
    FROM variants u JOIN variants k
      ON u.shortened = k.form OR u.form = k.shortened
      OR (u.shortened = k.shortened AND u.place = k.place)
    WHERE k.name IN (SELECT event_type FROM event_types)
    QUALIFY row_number() OVER (PARTITION BY u.name ORDER BY reason, suggested_type) = 1
)
SELECT unknown.*, suggested_type, reason FROM unknown LEFT JOIN candidates USING (event_type)
