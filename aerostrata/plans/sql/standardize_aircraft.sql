SELECT trim(aircraft_id, ' ') AS aircraft_id,
       upper(trim(tail_number, ' ')) AS tail_number,
       upper(trim(airline_code, ' ')) AS airline_code,
       trim(manufacturer, ' ') AS manufacturer,
       trim(model, ' ') AS model,
       TRY_CAST(seat_capacity AS INTEGER) AS seat_capacity,
       upper(trim(operational_status, ' ')) AS operational_status,
       TRY_CAST(in_service_date AS DATE) AS in_service_date
FROM aircraft
