WITH lists AS (
    SELECT company_name, 'a' AS market FROM listed_a WHERE dt = (SELECT max(dt) FROM listed_a)
    UNION ALL
    SELECT company_name, 'h' FROM listed_h WHERE dt = (SELECT max(dt) FROM listed_h)
), companies AS (
    SELECT market, company_name, count(DISTINCT (dt, event_type)) AS negative_events,
           max(dt) AS last_dt, list_sort(list(DISTINCT event_type)) AS negative_types
    FROM landed_events JOIN lists ON event_subject = company_name
    WHERE event_type IN (SELECT event_type FROM event_types WHERE event_property = '利空')
      AND strptime(dt, '%Y%m%d')::DATE >= (SELECT max(strptime(dt, '%Y%m%d')::DATE) - 29
                                           FROM landed_events)
    GROUP BY market, company_name
)
SELECT market,
       (row_number() OVER (PARTITION BY market ORDER BY negative_events DESC, company_name))::INT
           AS rk,
       company_name, negative_events, last_dt, negative_types
FROM companies
QUALIFY rk <= 100
