SELECT *
FROM standardize_baggage
WHERE baggage_event_id IS NOT NULL AND bag_tag_id IS NOT NULL AND flight_id IS NOT NULL AND airport_code IS NOT NULL
  AND baggage_status IN ('CHECKED_IN', 'SECURITY_CLEARED', 'LOADED', 'TRANSFERRED', 'ARRIVED', 'MISROUTED')
