SELECT line_id, dt,
       CASE WHEN len(f) < 11 THEN 'too_few_fields'
            WHEN len(f) > 11 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(f[1], '\d+') OR try_cast(f[1] AS BIGINT) IS NULL
                THEN 'bad_id'
            WHEN NOT regexp_full_match(f[5], '0*[56]') THEN 'bad_news_type'
       END AS reason,
       len(f)::INT AS field_count, line_text
FROM (SELECT *, string_split(line_text, chr(1)) AS f FROM landing_lines)
WHERE reason IS NOT NULL
