SELECT DISTINCT bag_tag_id, flight_id, airport_code, event_time_utc AS loaded_at,
       event_time_utc + INTERVAL 12 HOUR AS due_at
FROM validate_baggage loading
WHERE baggage_status = 'LOADED'
  AND event_time_utc + INTERVAL 12 HOUR <= (SELECT max(event_time_utc) FROM validate_baggage)
  AND NOT EXISTS (
      SELECT 1
      FROM validate_baggage later
      WHERE later.bag_tag_id = loading.bag_tag_id
        AND later.event_time_utc > loading.event_time_utc
        AND later.event_time_utc <= loading.event_time_utc + INTERVAL 12 HOUR
  )
