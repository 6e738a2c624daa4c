WITH steps AS (
    SELECT airport_code,
           lag(baggage_status) OVER in_order AS from_status,
           baggage_status AS to_status,
           (epoch_us(event_time_utc) - epoch_us(lag(event_time_utc) OVER in_order)) / 60e6 AS minutes
    FROM baggage_events_clean
    WHERE event_time_utc IS NOT NULL
    WINDOW in_order AS (PARTITION BY bag_tag_id ORDER BY event_time_utc, baggage_event_id)
    QUALIFY lag(airport_code) OVER in_order = airport_code
)
SELECT airport_code, from_status, to_status,
       count(*) AS step_count,
       avg(minutes) AS average_minutes,
       list_sort(list(minutes))[(90 * count(*) + 99) // 100] AS p90_minutes,
       max(minutes) AS maximum_minutes
FROM steps
GROUP BY ALL
