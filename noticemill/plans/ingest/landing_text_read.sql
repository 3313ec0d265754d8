WITH split AS (
    SELECT line_id, dt, [nullif(field, '\N') FOR field IN string_split(line_text, chr(1))] AS f
    FROM landing_lines
)
SELECT line_id,
       CASE WHEN regexp_full_match(f[1], '-?\d+') THEN try_cast(f[1] AS BIGINT) END AS id,
       f[2] AS stock_name, f[3] AS event_subject, f[4] AS subject_id,
       CASE WHEN regexp_full_match(f[5], '-?\d+') THEN try_cast(f[5] AS INT) END AS news_type,
       f[6] AS event_object, f[7] AS object_id, f[8] AS event_type, f[9] AS url,
       f[10] AS unique_id, f[11] AS search_id, dt
FROM split
