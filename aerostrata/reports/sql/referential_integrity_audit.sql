WITH orphans (check_name, missing_key) AS (
    SELECT 'flight_route', e.route_id
    FROM flight_events_clean e ANTI JOIN routes l ON e.route_id = trim(l.route_id, ' ')
    UNION ALL
    SELECT 'flight_origin', e.origin_airport
    FROM flight_events_clean e ANTI JOIN airports l ON e.origin_airport = upper(trim(l.airport_code, ' '))
    UNION ALL
    SELECT 'flight_destination', e.destination_airport
    FROM flight_events_clean e ANTI JOIN airports l ON e.destination_airport = upper(trim(l.airport_code, ' '))
    UNION ALL
    SELECT 'flight_airline', e.airline_code
    FROM flight_events_clean e ANTI JOIN airlines l ON e.airline_code = upper(trim(l.airline_code, ' '))
    UNION ALL
    SELECT 'flight_aircraft', e.aircraft_id
    FROM flight_events_clean e ANTI JOIN aircraft l ON e.aircraft_id = trim(l.aircraft_id, ' ')
    UNION ALL
    SELECT 'weather_airport', e.airport_code
    FROM weather_events_clean e ANTI JOIN airports l ON e.airport_code = upper(trim(l.airport_code, ' '))
    UNION ALL
    SELECT 'baggage_flight', e.flight_id
    FROM baggage_events_clean e ANTI JOIN flight_events_clean l ON e.flight_id = l.flight_id
)
SELECT *, count(*) AS orphan_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
