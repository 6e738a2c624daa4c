SELECT DISTINCT flight_id, bag_tag_id, airport_code, b.event_time_utc AS checked_in_at, f.event_time_utc AS cancelled_at
FROM validate_baggage b
JOIN validate_flights f USING (flight_id)
WHERE baggage_status = 'CHECKED_IN'
  AND status = 'CANCELLED'
  AND b.event_time_utc BETWEEN f.event_time_utc - INTERVAL 6 HOUR AND f.event_time_utc + INTERVAL 6 HOUR
