WITH dated AS (
    SELECT *, CAST(scheduled_departure_utc AS DATE) AS flight_date
    FROM operated_flights
    WHERE scheduled_departure_utc IS NOT NULL
),
days AS (SELECT origin_airport, destination_airport, flight_date, count(*) AS flight_count FROM dated GROUP BY ALL)
SELECT d.*,
       count(*) AS week_flight_count,
       count(*) FILTER (delay_minutes > 15) / count(*) AS week_delay_rate,
       sum(delay_minutes) / count(*) AS week_average_delay_minutes
FROM days d
JOIN dated f USING (origin_airport, destination_airport)
WHERE f.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY ALL
