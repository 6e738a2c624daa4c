SELECT *
FROM standardize_weather
WHERE weather_event_id IS NOT NULL AND airport_code IS NOT NULL
  AND weather_severity BETWEEN 0 AND 2 AND visibility_miles >= 0 AND wind_speed_mph >= 0
