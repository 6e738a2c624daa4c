SELECT aircraft_id, tail_number, airline_code, manufacturer, model, seat_capacity, operational_status, in_service_date,
       sequence_number, effective_time_utc, cdc_event_id
FROM validate_aircraft_cdc
QUALIFY row_number() OVER (
    PARTITION BY aircraft_id
    ORDER BY sequence_number DESC, effective_time_utc DESC, cdc_event_id DESC, batch_id DESC, tail_number DESC,
             airline_code DESC, manufacturer DESC, model DESC, seat_capacity DESC, operational_status DESC,
             in_service_date DESC, operation DESC, source_system DESC
) = 1 AND operation <> 'DELETE'
