SELECT auto_inc, e.news_id, count(line_no) AS line_count, arg_min(line_text, line_no) AS title,
       string_agg(line_text, chr(10) ORDER BY line_no) AS event_main
FROM announcement_events e LEFT JOIN announcement_lines l ON e.news_id = l.news_id
GROUP BY auto_inc, e.news_id
