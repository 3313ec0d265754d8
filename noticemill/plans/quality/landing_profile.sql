SELECT dt, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length
FROM (SELECT COLUMNS(*)::VARCHAR FROM landed_events)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    id, stock_name, event_subject, subject_id, news_type, event_object, object_id, event_type,
    url, unique_id, search_id
))
GROUP BY dt, column_name
