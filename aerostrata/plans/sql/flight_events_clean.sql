SELECT *
FROM validate_flights
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time_utc DESC, batch_id DESC, flight_id DESC, airline_code DESC, flight_number DESC,
             route_id DESC, origin_airport DESC, destination_airport DESC, aircraft_id DESC,
             scheduled_departure_utc DESC, scheduled_arrival_utc DESC, gate DESC, status DESC, delay_minutes DESC,
             source_system DESC
) = 1
