WITH RECURSIVE links AS (
    SELECT DISTINCT qiye_id, parent_id FROM company_groups
    WHERE qiye_id <> '' AND parent_id <> '' AND qiye_id <> parent_id
), reach AS (
    SELECT qiye_id, parent_id FROM links
    UNION
    SELECT reach.qiye_id, links.parent_id FROM reach JOIN links ON links.qiye_id = reach.parent_id
), members AS (
    SELECT up.qiye_id, min(up.parent_id) AS circle_id, count(*) AS circle_size
    FROM reach up JOIN reach back ON back.qiye_id = up.parent_id AND back.parent_id = up.qiye_id
    GROUP BY up.qiye_id
), owners AS (
    SELECT held.circle_id,
        count(DISTINCT links.parent_id)
            FILTER (holder.circle_id IS DISTINCT FROM held.circle_id) AS outside_owners
    FROM members held
    JOIN links ON links.qiye_id = held.qiye_id
    LEFT JOIN members holder ON holder.qiye_id = links.parent_id
    GROUP BY held.circle_id
)
SELECT qiye_id, circle_id, circle_size, outside_owners FROM members JOIN owners USING (circle_id)
