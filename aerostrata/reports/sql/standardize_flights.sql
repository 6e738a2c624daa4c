SELECT trim(event_id, ' ') AS event_id,
       trim(flight_id, ' ') AS flight_id,
       upper(trim(airline_code, ' ')) AS airline_code,
       trim(flight_number, ' ') AS flight_number,
       trim(route_id, ' ') AS route_id,
       upper(trim(origin_airport, ' ')) AS origin_airport,
       upper(trim(destination_airport, ' ')) AS destination_airport,
       trim(aircraft_id, ' ') AS aircraft_id,
       timezone('UTC', TRY_CAST(scheduled_departure_utc AS TIMESTAMPTZ)) AS scheduled_departure_utc,
       timezone('UTC', TRY_CAST(scheduled_arrival_utc AS TIMESTAMPTZ)) AS scheduled_arrival_utc,
       upper(trim(gate, ' ')) AS gate,
       upper(trim(status, ' ')) AS status,
       TRY_CAST(delay_minutes AS INTEGER) AS delay_minutes,
       timezone('UTC', TRY_CAST(event_time_utc AS TIMESTAMPTZ)) AS event_time_utc,
       batch_id,
       source_system
FROM flight_events
