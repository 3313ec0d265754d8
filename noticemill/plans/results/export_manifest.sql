-- With every quoted stretch blanked out, line breaks end records and commas separate fields.
WITH blanked AS (
    SELECT dt, regexp_replace(regexp_replace(csv_text, '^\x{FEFF}', ''), '"[^"]*"', 'q', 'g')
               AS text
    FROM export_files
), files AS (
    SELECT dt, [len(string_split(line, ',')) FOR line IN string_split_regex(text, '\r?\n')
                IF line <> ''][2:] AS widths
    FROM blanked
)
SELECT dt, count(*) AS file_count,
       sum(len([width FOR width IN widths IF width <= 20]))::BIGINT AS row_count,
       sum(len([width FOR width IN widths IF width > 20]))::BIGINT AS skipped_count,
       dt || '-公告数据导出' AS subject,
       '今天的公告数据已导出，共' || row_count || '条，详情见附件，请查收，谢谢' AS message
FROM files GROUP BY dt
