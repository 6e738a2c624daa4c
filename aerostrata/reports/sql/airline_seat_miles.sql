SELECT CAST(f.scheduled_departure_utc AS DATE) AS flight_date, f.airline_code,
       count(*) AS flight_count,
       count(*) FILTER (seat_capacity IS NULL OR distance_miles IS NULL) AS unknown_count,
       CAST(coalesce(sum(seat_capacity), 0) AS BIGINT) AS seats,
       CAST(coalesce(sum(CAST(seat_capacity AS BIGINT) * distance_miles), 0) AS BIGINT) AS seat_miles
FROM operated_flights f
JOIN flight_features_as_of USING (flight_id)
JOIN flight_aircraft_as_of USING (event_id)
GROUP BY ALL
