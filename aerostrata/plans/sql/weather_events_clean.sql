SELECT *
FROM validate_weather
QUALIFY row_number() OVER (
    PARTITION BY weather_event_id
    ORDER BY observation_time_utc DESC, batch_id DESC, airport_code DESC, temperature_f DESC, wind_speed_mph DESC,
             visibility_miles DESC, precipitation_inches DESC, weather_condition DESC, weather_severity DESC,
             source_system DESC
) = 1
