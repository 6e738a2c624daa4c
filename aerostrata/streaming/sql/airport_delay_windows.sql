WITH reports AS (
    SELECT DISTINCT event_id, origin_airport, event_time_utc, delay_minutes
    FROM validate_flights
    WHERE status = 'DEPARTED' AND event_time_utc IS NOT NULL
),
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time_utc) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM reports
)
SELECT origin_airport, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS report_count,
       count(*) FILTER (delay_minutes > 15) AS delayed_count,
       sum(delay_minutes) / count(*) AS average_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes
FROM placed
GROUP BY ALL
