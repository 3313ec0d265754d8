WITH days AS (
    SELECT subject_id, dt,
           count(DISTINCT event_type) FILTER (event_property = '利好') AS positive_events,
           count(DISTINCT event_type) FILTER (event_property = '利空') AS negative_events,
           count(DISTINCT event_type) FILTER (event_property = '中性') AS neutral_events,
           positive_events - negative_events AS balance
    FROM landed_events LEFT JOIN event_types USING (event_type)
    WHERE subject_id <> ''
    GROUP BY subject_id, dt
)
SELECT *, (sum(balance) OVER (PARTITION BY subject_id ORDER BY strptime(dt, '%Y%m%d')::DATE
                              RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS balance_7d
FROM days
