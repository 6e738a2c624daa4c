SELECT trim(weather_event_id, ' ') AS weather_event_id,
       upper(trim(airport_code, ' ')) AS airport_code,
       timezone('UTC', TRY_CAST(observation_time_utc AS TIMESTAMPTZ)) AS observation_time_utc,
       TRY_CAST(temperature_f AS INTEGER) AS temperature_f,
       TRY_CAST(wind_speed_mph AS INTEGER) AS wind_speed_mph,
       TRY_CAST(trunc(visibility_miles) AS INTEGER) AS visibility_miles,
       precipitation_inches,
       upper(trim(weather_condition, ' ')) AS weather_condition,
       TRY_CAST(weather_severity AS INTEGER) AS weather_severity,
       batch_id,
       source_system
FROM weather_events
