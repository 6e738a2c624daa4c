SELECT event_id, flight_id, f.aircraft_id, scheduled_departure_utc,
       tail_number, manufacturer, model, seat_capacity, operational_status, sequence_number, effective_from
FROM flight_events_clean f
LEFT JOIN aircraft_history h
       ON h.aircraft_id = f.aircraft_id
      AND effective_from <= scheduled_departure_utc
      AND coalesce(effective_to, 'infinity') > scheduled_departure_utc
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY sequence_number DESC, effective_from DESC, cdc_event_id DESC
) = 1
