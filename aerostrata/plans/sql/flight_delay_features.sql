SELECT event_id, flight_id, airline_code, origin_airport, destination_airport, aircraft_id, status,
       scheduled_departure_utc,
       CAST(hour(scheduled_departure_utc) AS INTEGER) AS departure_hour,
       CAST(dayofweek(scheduled_departure_utc) + 1 AS INTEGER) AS departure_day_of_week,
       distance_miles, scheduled_duration_minutes,
       temperature_f, wind_speed_mph, visibility_miles, precipitation_inches, weather_severity,
       delay_minutes, CAST(delay_minutes > 15 AS INTEGER) AS is_delayed
FROM flight_events_clean
JOIN enrich_route USING (event_id)
JOIN enrich_origin_weather USING (event_id, origin_airport)
