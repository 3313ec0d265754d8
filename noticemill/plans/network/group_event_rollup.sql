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
), negative AS (
    SELECT subject_id, count(DISTINCT (dt, event_type)) AS events
    FROM landed_events
    WHERE event_type IN (SELECT event_type FROM event_types WHERE event_property = '利空')
    GROUP BY subject_id
)
SELECT holder AS parent_id, count(*) AS descendant_count, max(hops) AS max_depth,
       coalesce(max(own.events), 0) AS own_negative_events,
       coalesce(sum(below.events), 0)::BIGINT AS descendant_negative_events
FROM above
LEFT JOIN negative own ON own.subject_id = holder
LEFT JOIN negative below ON below.subject_id = company
GROUP BY holder
