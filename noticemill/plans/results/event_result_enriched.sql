WITH RECURSIVE grouped AS (
    SELECT dt, event_type, subject_id, coalesce(object_id, '') AS object_id,
           unnest(first(struct_pack(id, event_subject, stock_name, news_type, event_object)
                        ORDER BY id, event_subject, stock_name, news_type, event_object)),
           count(DISTINCT id) AS heat,
           list_sort(list_distinct(list(url))) AS related_news_url,
           list_sort(coalesce(list(unique_id) FILTER (unique_id IS NOT NULL), [])) AS news_source
    FROM landed_events WHERE dt = (SELECT max(dt) FROM landed_events)
    GROUP BY dt, event_type, subject_id, coalesce(object_id, '')
), lists AS (
    SELECT company_name, 'A股上市公司' AS label FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION
    SELECT company_name, '港股上市公司' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), labels AS (
    SELECT company_name, string_agg(label, ',' ORDER BY label) AS label FROM lists GROUP BY ALL
), links AS (
    SELECT qiye_id, parent_id, min(relation) AS relation
    FROM company_groups WHERE qiye_id <> '' AND parent_id <> '' AND qiye_id <> parent_id
    GROUP BY qiye_id, parent_id
), above(company, holder, hops) USING KEY (company, holder) AS (
    SELECT qiye_id, parent_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT a.company, l.parent_id, a.hops + 1
    FROM above a JOIN links l ON l.qiye_id = a.holder
    ANTI JOIN recurring.above known ON known.company = a.company AND known.holder = l.parent_id
    WHERE l.parent_id <> a.company
), listed AS (
    SELECT qiye_id AS holder, min(qiye_name) AS name
    FROM company_groups JOIN lists ON qiye_name = company_name
    GROUP BY qiye_id
), owners AS (
    SELECT company, name, relation
    FROM above JOIN listed USING (holder)
    LEFT JOIN links ON qiye_id = company AND parent_id = holder
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY hops, holder) = 1
), texts AS (
    SELECT auto_inc, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM announcement_events JOIN announcement_lines USING (news_id)
    WHERE auto_inc IN (SELECT id FROM grouped)
    GROUP BY auto_inc
), short_names AS (
    SELECT subject_id AS object_id, stock_name AS short_name
    FROM landed_events WHERE subject_id <> '' AND stock_name <> '' AND unique_id <> ''
    GROUP BY subject_id, stock_name
    QUALIFY row_number() OVER (PARTITION BY subject_id
                               ORDER BY count(DISTINCT unique_id) DESC, stock_name) = 1
)
SELECT 'GG' || id AS id, stock_name AS event_subject_short, event_subject, subject_id,
       coalesce(subject_label.label,
                CASE news_type WHEN 5 THEN 'A股上市公司' WHEN 6 THEN '港股上市公司' ELSE '' END)
           AS subject_type,
       coalesce(subject_owner.name, '') AS subject_ass_public_company,
       coalesce(subject_owner.relation, '') AS with_event_subject_relation,
       coalesce(short_name, '') AS event_object_short,
       coalesce(event_object, '') AS event_object, object_id,
       coalesce(object_label.label, '') AS object_type,
       coalesce(object_owner.name, '') AS object_ass_public_company,
       coalesce(object_owner.relation, '') AS with_event_object_relation,
       event_type, coalesce(event_property, '') AS event_property,
       heat::VARCHAR AS event_repeat_count, '公告' AS source_type, related_news_url, news_source,
       coalesce(text, '') AS event_main, dt
FROM grouped
LEFT JOIN event_types USING (event_type)
LEFT JOIN labels subject_label ON event_subject = subject_label.company_name
LEFT JOIN labels object_label ON event_object = object_label.company_name
LEFT JOIN owners subject_owner ON subject_id = subject_owner.company
LEFT JOIN owners object_owner ON object_id = object_owner.company
LEFT JOIN short_names USING (object_id)
LEFT JOIN texts ON id = auto_inc
