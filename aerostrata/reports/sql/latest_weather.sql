SELECT *
FROM weather_events_clean
QUALIFY row_number() OVER (
    PARTITION BY airport_code
    ORDER BY observation_time_utc DESC, weather_event_id DESC
) = 1
