SELECT flight_id, event_time_utc, event_id, batch_id, status, delay_minutes, gate,
       origin_airport, destination_airport, scheduled_departure_utc
FROM validate_flights
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY event_time_utc DESC, event_id DESC, batch_id DESC, status DESC, delay_minutes DESC, gate DESC,
             origin_airport DESC, destination_airport DESC, scheduled_departure_utc DESC
) = 1
