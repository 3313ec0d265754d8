WITH entries AS (
    SELECT 'a' AS market, company_name, strptime(dt, '%Y%m%d')::DATE AS day FROM listed_a
    UNION SELECT 'h', company_name, strptime(dt, '%Y%m%d')::DATE FROM listed_h
), snapshots AS (
    SELECT market, day, lead(day) OVER (PARTITION BY market ORDER BY day) AS next_day,
           max(day) OVER (PARTITION BY market) AS newest_day
    FROM (SELECT DISTINCT market, day FROM entries)
), aliases AS (
    SELECT DISTINCT event_subject AS name, subject_id FROM landed_events WHERE subject_id <> ''
), same_company AS (
    SELECT a.name, b.name AS other FROM aliases a JOIN aliases b USING (subject_id)
    UNION SELECT company_name, company_name FROM entries
), exits AS (
    SELECT market, name AS company_name, other AS company, next_day AS exit_day
    FROM same_company JOIN entries ON entries.company_name = other
    JOIN snapshots USING (market, day)
    QUALIFY row_number() OVER (PARTITION BY market, name ORDER BY day DESC, other DESC) = 1
), events AS (
    SELECT DISTINCT event_subject, event_type, strptime(dt, '%Y%m%d')::DATE AS event_day
    FROM landed_events JOIN event_types USING (event_type) WHERE event_subject <> ''
), watched AS (
    SELECT market, event_type, company,
           CASE WHEN exit_day <= event_day + 30 THEN company END AS leaver
    FROM entries JOIN snapshots USING (market, day) JOIN exits USING (market, company_name)
    JOIN events ON event_subject = company_name AND event_day >= day AND event_day < next_day
    WHERE event_day + 30 <= newest_day
), markets AS (
    SELECT market, count(DISTINCT leaver) / count(DISTINCT company) AS market_rate
    FROM watched GROUP BY market
)
SELECT market, event_type, count(DISTINCT company) AS company_count,
       count(DISTINCT leaver) AS exit_count, exit_count / company_count AS exit_rate,
       exit_rate / nullif(market_rate, 0) AS lift
FROM watched JOIN markets USING (market)
GROUP BY market, event_type, market_rate
