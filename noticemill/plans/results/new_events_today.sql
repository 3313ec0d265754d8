WITH dated AS (SELECT *, max(dt) OVER () AS newest FROM landed_events)
SELECT newest AS dt, event_type, subject_id,
       count(*) FILTER (dated.dt = newest) AS row_count,
       max(dated.dt) FILTER (dated.dt < newest) AS last_seen_dt
FROM dated
GROUP BY newest, event_type, subject_id
HAVING row_count > 0
   AND coalesce(strptime(last_seen_dt, '%Y%m%d') < strptime(newest, '%Y%m%d') - INTERVAL 7 DAY,
                true)
