SELECT airport_code, observation_time_utc, weather_event_id, row_number() OVER newest_first AS recency_rank
FROM weather_events_clean
WINDOW newest_first AS (PARTITION BY airport_code ORDER BY observation_time_utc DESC, weather_event_id DESC)
