WITH verdicts (table_name, failed_column) AS (
    SELECT 'weather_events',
           CASE WHEN weather_event_id IS NULL THEN 'weather_event_id'
                WHEN airport_code IS NULL THEN 'airport_code'
                WHEN coalesce(weather_severity, -1) NOT BETWEEN 0 AND 2 THEN 'weather_severity'
                WHEN coalesce(visibility_miles, -1) < 0 THEN 'visibility_miles'
                WHEN coalesce(wind_speed_mph, -1) < 0 THEN 'wind_speed_mph'
           END
    FROM standardize_weather
    UNION ALL
    SELECT 'baggage_events',
           CASE WHEN baggage_event_id IS NULL THEN 'baggage_event_id'
                WHEN bag_tag_id IS NULL THEN 'bag_tag_id'
                WHEN flight_id IS NULL THEN 'flight_id'
                WHEN airport_code IS NULL THEN 'airport_code'
                WHEN coalesce(baggage_status, '')
                     NOT IN ('CHECKED_IN', 'SECURITY_CLEARED', 'LOADED', 'TRANSFERRED', 'ARRIVED', 'MISROUTED')
                    THEN 'baggage_status'
           END
    FROM standardize_baggage
    UNION ALL
    SELECT 'aircraft_cdc_events',
           CASE WHEN aircraft_id IS NULL THEN 'aircraft_id'
                WHEN sequence_number IS NULL THEN 'sequence_number'
                WHEN effective_time_utc IS NULL THEN 'effective_time_utc'
           END
    FROM standardize_aircraft_cdc
)
SELECT table_name, failed_column, count(*) AS rejected_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS rejected_share
FROM verdicts
GROUP BY table_name, failed_column
QUALIFY failed_column IS NOT NULL
