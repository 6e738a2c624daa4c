WITH movements (airport_code, moment, kind) AS (
    SELECT origin_airport, scheduled_departure_utc, 1 FROM operated_flights
    UNION ALL SELECT destination_airport, scheduled_arrival_utc, 2 FROM operated_flights
    UNION ALL SELECT origin_airport, expected_departure, 3 FROM operated_flights
    UNION ALL SELECT destination_airport, expected_arrival, 4 FROM operated_flights
)
SELECT airport_code, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (kind = 1) AS scheduled_departures,
       count(*) FILTER (kind = 2) AS scheduled_arrivals,
       count(*) FILTER (kind = 3) AS expected_departures,
       count(*) FILTER (kind = 4) AS expected_arrivals
FROM movements
WHERE moment IS NOT NULL
GROUP BY ALL
