WITH scans AS (
    SELECT DISTINCT baggage_event_id, bag_tag_id, airport_code, event_time_utc AS seen
    FROM validate_baggage
    WHERE event_time_utc IS NOT NULL
),
marked AS (
    SELECT *, seen > lag(seen) OVER (PARTITION BY bag_tag_id, airport_code ORDER BY seen) + INTERVAL 1 HOUR AS starts
    FROM scans
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY bag_tag_id, airport_code ORDER BY seen) AS number FROM marked
)
SELECT bag_tag_id, airport_code, min(seen) AS first_scan_at, max(seen) AS last_scan_at, count(*) AS scan_count
FROM numbered
GROUP BY bag_tag_id, airport_code, number
