WITH observations AS (
    SELECT *
    FROM weather_events_clean
    WHERE observation_time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_code, observation_time_utc ORDER BY weather_event_id DESC) = 1
),
longest AS (
    SELECT route_id,
           max(TRY_CAST(distance_miles AS INTEGER)) AS distance_miles,
           max(TRY_CAST(scheduled_duration_minutes AS INTEGER)) AS scheduled_duration_minutes
    FROM routes
    GROUP BY ALL
)
SELECT flight_id, airline_code, origin_airport, destination_airport, scheduled_departure_utc,
       CAST(hour(scheduled_departure_utc) AS INTEGER) AS departure_hour,
       CAST(dayofweek(scheduled_departure_utc) + 1 AS INTEGER) AS departure_day_of_week,
       distance_miles, scheduled_duration_minutes, observation_time_utc,
       temperature_f, wind_speed_mph, visibility_miles, precipitation_inches, weather_condition, weather_severity,
       delay_minutes, CAST(delay_minutes > 15 AS INTEGER) AS is_delayed
FROM operated_flights
LEFT JOIN longest USING (route_id)
ASOF LEFT JOIN observations ON origin_airport = airport_code AND scheduled_departure_utc >= observation_time_utc
WHERE scheduled_departure_utc IS NOT NULL
