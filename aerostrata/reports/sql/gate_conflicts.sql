SELECT origin_airport, gate, flight_id, expected_departure AS expected_departure_utc,
       lag(flight_id) OVER queue AS previous_flight_id,
       (epoch_us(expected_departure) - epoch_us(lag(expected_departure) OVER queue)) / 60e6 AS minutes_apart,
       abs(epoch_us(scheduled_departure_utc) - epoch_us(lag(scheduled_departure_utc) OVER queue)) >= 30 * 60e6
           AS caused_by_delay
FROM operated_flights
WHERE gate <> '' AND scheduled_departure_utc IS NOT NULL
WINDOW queue AS (PARTITION BY origin_airport, gate ORDER BY expected_departure, flight_id)
QUALIFY minutes_apart < 30
