WITH scans AS (
    SELECT *, row_number() OVER in_order AS number, lag(airport_code) OVER in_order AS airport_before
    FROM baggage_events_clean
    WINDOW in_order AS (PARTITION BY bag_tag_id ORDER BY event_time_utc NULLS FIRST, baggage_event_id)
)
SELECT bag_tag_id,
       count(*) AS scan_count,
       count(DISTINCT flight_id) AS flight_count,
       min(event_time_utc) AS first_scan_at,
       max(event_time_utc) AS last_scan_at,
       arg_max(baggage_status, number) AS last_status,
       arg_max(airport_code, number) AS last_airport,
       string_agg(airport_code, '>' ORDER BY number) FILTER (airport_code IS DISTINCT FROM airport_before) AS airport_path,
       bool_or(baggage_status = 'MISROUTED') AS was_misrouted
FROM scans
GROUP BY ALL
