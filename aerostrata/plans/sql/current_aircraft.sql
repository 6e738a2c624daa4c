SELECT aircraft_id, tail_number, airline_code, manufacturer, model, seat_capacity, operational_status, in_service_date,
       sequence_number, effective_from, cdc_event_id
FROM aircraft_history
WHERE is_current
