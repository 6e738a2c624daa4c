WITH steps AS (
    SELECT lag(status) OVER in_order AS from_status,
           status AS to_status,
           (epoch_us(event_time_utc) - epoch_us(lag(event_time_utc) OVER in_order)) / 60e6 AS minutes,
           delay_minutes - lag(delay_minutes) OVER in_order AS added
    FROM flight_events_clean
    WHERE event_time_utc IS NOT NULL
    WINDOW in_order AS (PARTITION BY flight_id ORDER BY event_time_utc, event_id)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(minutes) AS average_minutes,
       CAST(sum(added) AS BIGINT) AS added_delay_minutes
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
