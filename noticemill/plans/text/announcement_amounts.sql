WITH lines AS (
    SELECT 'current' AS origin, news_id AS document_id, line_no, line_text FROM announcement_lines
    UNION ALL SELECT 'archive', unique_id, line_no, line_text FROM archive_lines
), runs AS (
    SELECT origin, document_id, line_no,
           unnest(regexp_extract_all(line_text, '([0-9][0-9,.]*)(元|万元|亿元|)', 1)) AS number,
           unnest(regexp_extract_all(line_text, '([0-9][0-9,.]*)(元|万元|亿元|)', 2)) AS unit
    FROM lines
), amounts AS (
    SELECT *, replace(number, ',', '')::DOUBLE
              * CASE unit WHEN '元' THEN 1 WHEN '万元' THEN 1e4 ELSE 1e8 END AS yuan
    FROM runs
    WHERE unit <> '' AND regexp_full_match(number, '(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
)
SELECT origin, document_id, count(*) AS amount_count, sum(yuan) AS total_yuan,
       max(yuan) AS largest_yuan, min(line_no) AS first_line_no
FROM amounts
GROUP BY origin, document_id
