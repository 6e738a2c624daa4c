WITH reports AS (
    SELECT *, last_value(scheduled_departure_utc IGNORE NULLS)
              OVER (PARTITION BY flight_id ORDER BY event_time_utc, event_id) AS known_departure
    FROM flight_events_clean
    WHERE event_time_utc IS NOT NULL
),
plans AS (
    SELECT flight_id, event_id, event_time_utc, known_departure,
           unnest(['gate', 'aircraft_id', 'scheduled_departure_utc']) AS attribute,
           unnest([gate, aircraft_id, CAST(scheduled_departure_utc AS VARCHAR)]) AS new_value
    FROM reports
)
SELECT flight_id, event_id, event_time_utc AS changed_at, attribute,
       lag(new_value) OVER in_order AS old_value, new_value,
       (epoch_us(known_departure) - epoch_us(event_time_utc)) / 60e6 AS notice_minutes
FROM plans
WHERE new_value IS NOT NULL
WINDOW in_order AS (PARTITION BY flight_id, attribute ORDER BY event_time_utc, event_id)
QUALIFY lag(new_value) OVER in_order != new_value
