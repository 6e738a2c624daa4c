SELECT *
FROM validate_aircraft_cdc
QUALIFY row_number() OVER (
    PARTITION BY cdc_event_id
    ORDER BY effective_time_utc DESC, batch_id DESC, aircraft_id DESC, tail_number DESC, airline_code DESC,
             manufacturer DESC, model DESC, seat_capacity DESC, operational_status DESC, in_service_date DESC,
             operation DESC, sequence_number DESC, source_system DESC
) = 1
