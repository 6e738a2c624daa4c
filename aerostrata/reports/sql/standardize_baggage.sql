SELECT trim(baggage_event_id, ' ') AS baggage_event_id,
       trim(bag_tag_id, ' ') AS bag_tag_id,
       trim(flight_id, ' ') AS flight_id,
       trim(passenger_id, ' ') AS passenger_id,
       upper(trim(airport_code, ' ')) AS airport_code,
       upper(trim(baggage_status, ' ')) AS baggage_status,
       upper(trim(scan_location, ' ')) AS scan_location,
       timezone('UTC', TRY_CAST(event_time_utc AS TIMESTAMPTZ)) AS event_time_utc,
       batch_id,
       source_system
FROM baggage_events
