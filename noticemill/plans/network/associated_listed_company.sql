WITH RECURSIVE links AS (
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
), lists AS (
    SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION ALL
    SELECT company_name, 'h' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), listed AS (
    SELECT qiye_id AS holder, min(qiye_name) AS name
    FROM company_groups JOIN lists ON qiye_name = company_name
    GROUP BY qiye_id
)
SELECT company AS subject_id, holder AS listed_id, hops, name AS subject_ass_public_company,
       relation AS with_event_subject_relation
FROM above JOIN listed USING (holder)
LEFT JOIN links ON qiye_id = company AND parent_id = holder
WHERE company IN (SELECT subject_id FROM landed_events)
QUALIFY row_number() OVER (PARTITION BY company ORDER BY hops, holder) = 1
