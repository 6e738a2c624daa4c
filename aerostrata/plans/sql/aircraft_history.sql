SELECT c.aircraft_id, tail_number, airline_code, manufacturer, model, seat_capacity, operational_status, in_service_date,
       c.sequence_number, effective_from, effective_to, is_current, c.cdc_event_id, batch_id, source_system
FROM aircraft_changes_clean c
JOIN scd2_intervals i ON c.cdc_event_id IS NOT DISTINCT FROM i.cdc_event_id
WHERE c.operation <> 'DELETE'
