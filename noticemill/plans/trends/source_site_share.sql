WITH links AS (
    SELECT url, (dt, event_type, subject_id) AS event,
           translate(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
    FROM landed_events WHERE site <> ''
)
SELECT site, count(DISTINCT url) AS url_count, count(DISTINCT event) AS event_count,
       count(DISTINCT event) FILTER (sites = 1) AS sole_count,
       count(DISTINCT event) / (SELECT count(DISTINCT event) FROM links) AS event_share
FROM (SELECT *, count(DISTINCT site) OVER (PARTITION BY event) AS sites FROM links)
GROUP BY site
