SELECT event_id, origin_airport, temperature_f, wind_speed_mph, visibility_miles, precipitation_inches, weather_severity
FROM flight_events_clean
LEFT JOIN latest_weather ON origin_airport = airport_code
