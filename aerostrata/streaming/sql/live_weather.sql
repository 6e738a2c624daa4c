SELECT *
FROM validate_weather
QUALIFY row_number() OVER (
    PARTITION BY airport_code
    ORDER BY observation_time_utc DESC, weather_event_id DESC, batch_id DESC, temperature_f DESC,
             wind_speed_mph DESC, visibility_miles DESC, precipitation_inches DESC, weather_condition DESC,
             weather_severity DESC, source_system DESC
) = 1
