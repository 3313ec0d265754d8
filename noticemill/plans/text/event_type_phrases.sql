WITH held AS (
    SELECT news_id, token, count(*) OVER (PARTITION BY token) AS token_announcements
    FROM (SELECT news_id, unnest(string_split_regex(line_text, '[，。：]')) AS token
          FROM announcement_lines)
    WHERE token <> ''
    GROUP BY news_id, token
), shares AS (
    SELECT event_type, token, count(DISTINCT news_id) AS type_announcements, token_announcements,
           type_announcements / token_announcements AS type_share
    FROM held JOIN announcement_events USING (news_id) JOIN event_types USING (event_type)
    GROUP BY event_type, token, token_announcements HAVING type_announcements >= 3
)
SELECT event_type,
       (row_number() OVER (PARTITION BY event_type
                           ORDER BY type_share DESC, type_announcements DESC, token))::INT AS rk,
       token, type_announcements, token_announcements, type_share
FROM shares
QUALIFY rk <= 10
