WITH linked AS (
    SELECT flight_id, aircraft_id, origin_airport, delay_minutes,
           lag(flight_id) OVER legs AS previous_flight_id,
           lag(delay_minutes) OVER legs AS inbound_delay_minutes,
           lag(destination_airport) OVER legs = origin_airport AS connected,
           (epoch_us(scheduled_departure_utc) - epoch_us(lag(scheduled_arrival_utc) OVER legs)) / 60e6
               AS scheduled_ground_minutes
    FROM operated_flights
    WHERE aircraft_id IS NOT NULL AND scheduled_departure_utc IS NOT NULL AND scheduled_arrival_utc IS NOT NULL
    WINDOW legs AS (PARTITION BY aircraft_id ORDER BY scheduled_departure_utc, flight_id)
)
SELECT *, scheduled_ground_minutes + delay_minutes - inbound_delay_minutes AS expected_ground_minutes
FROM linked
