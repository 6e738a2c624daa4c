WITH versions AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM validate_flights)
SELECT event_id,
       count(*) AS delivery_count,
       (SELECT count(*) FROM versions v WHERE v.event_id = f.event_id) AS version_count,
       min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id,
       concat_ws(
           ',',
           if(count(DISTINCT [flight_id]) > 1, 'flight_id', NULL),
           if(count(DISTINCT [airline_code]) > 1, 'airline_code', NULL),
           if(count(DISTINCT [flight_number]) > 1, 'flight_number', NULL),
           if(count(DISTINCT [route_id]) > 1, 'route_id', NULL),
           if(count(DISTINCT [origin_airport]) > 1, 'origin_airport', NULL),
           if(count(DISTINCT [destination_airport]) > 1, 'destination_airport', NULL),
           if(count(DISTINCT [aircraft_id]) > 1, 'aircraft_id', NULL),
           if(count(DISTINCT [scheduled_departure_utc]) > 1, 'scheduled_departure_utc', NULL),
           if(count(DISTINCT [scheduled_arrival_utc]) > 1, 'scheduled_arrival_utc', NULL),
           if(count(DISTINCT [gate]) > 1, 'gate', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [delay_minutes]) > 1, 'delay_minutes', NULL),
           if(count(DISTINCT [event_time_utc]) > 1, 'event_time_utc', NULL),
           if(count(DISTINCT [source_system]) > 1, 'source_system', NULL)
       ) AS conflicting_columns
FROM validate_flights f
GROUP BY event_id
HAVING count(*) > 1
