WITH dated AS (SELECT *, CAST(scheduled_departure_utc AS DATE) AS flight_date FROM flight_events_clean)
SELECT CAST(grouping(flight_date, airline_code, origin_airport) AS INTEGER) AS grouping_level,
       flight_date, airline_code, origin_airport,
       count(*) AS flight_count,
       count(*) FILTER (delay_minutes > 15) AS delayed_flight_count,
       CAST((200 * sum(delay_minutes) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS average_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes
FROM dated
GROUP BY CUBE (flight_date, airline_code, origin_airport)
HAVING count(*) > 0
