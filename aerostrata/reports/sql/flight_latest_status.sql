SELECT flight_id, * EXCLUDE (flight_id, batch_id, source_system), count(*) OVER (PARTITION BY flight_id) AS event_count
FROM flight_events_clean
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time_utc DESC, event_id DESC) = 1
