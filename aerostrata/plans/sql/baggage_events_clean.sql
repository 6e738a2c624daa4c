SELECT *
FROM validate_baggage
QUALIFY row_number() OVER (
    PARTITION BY baggage_event_id
    ORDER BY event_time_utc DESC, batch_id DESC, bag_tag_id DESC, flight_id DESC, passenger_id DESC,
             airport_code DESC, baggage_status DESC, scan_location DESC, source_system DESC
) = 1
