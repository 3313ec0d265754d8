SELECT token, count(*) AS occurrences, count(DISTINCT news_id) AS announcement_count
FROM (SELECT news_id, unnest(string_split_regex(line_text, '[，。：]')) AS token
      FROM announcement_lines)
WHERE token <> ''
GROUP BY token
