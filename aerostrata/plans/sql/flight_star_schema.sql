WITH airport AS (
    SELECT upper(trim(airport_code, ' ')) AS code, city, country FROM airports
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY airport_name DESC, city DESC, country DESC, latitude DESC, longitude DESC) = 1
),
airline AS (
    SELECT upper(trim(airline_code, ' ')) AS code, max(airline_name) AS airline_name FROM airlines GROUP BY code
),
route AS (
    SELECT trim(route_id, ' ') AS code, distance_miles FROM routes
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY origin_airport DESC, destination_airport DESC, distance_miles DESC) = 1
),
bags AS (
    SELECT flight_id, count(DISTINCT bag_tag_id) AS bag_count,
           count(DISTINCT bag_tag_id) FILTER (baggage_status = 'MISROUTED') AS misrouted_count
    FROM baggage_events_clean GROUP BY flight_id
)
SELECT f.flight_id, CAST(f.scheduled_departure_utc AS DATE) AS flight_date, status, delay_minutes,
       airline_code, airline_name, origin_airport, o.city AS origin_city, o.country AS origin_country,
       destination_airport, d.city AS destination_city, d.country AS destination_country, route_id, distance_miles,
       f.aircraft_id, seat_capacity, coalesce(bag_count, 0) AS bag_count, coalesce(misrouted_count, 0) AS misrouted_count
FROM flight_latest_status f
JOIN flight_aircraft_as_of a ON a.event_id = f.event_id
LEFT JOIN airline ON airline.code = airline_code
LEFT JOIN airport o ON o.code = origin_airport
LEFT JOIN airport d ON d.code = destination_airport
LEFT JOIN route ON route.code = route_id
LEFT JOIN bags ON bags.flight_id = f.flight_id
