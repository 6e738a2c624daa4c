WITH attributes AS (
    SELECT *
    FROM (
        SELECT * REPLACE (CAST(seat_capacity AS TEXT) AS seat_capacity, CAST(in_service_date AS TEXT) AS in_service_date)
        FROM aircraft_history
    )
    UNPIVOT INCLUDE NULLS (
        new_value FOR attribute
        IN (tail_number, airline_code, manufacturer, model, seat_capacity, operational_status, in_service_date)
    )
)
SELECT aircraft_id, cdc_event_id, effective_from AS changed_at, attribute,
       lag(new_value) OVER in_order AS old_value, new_value
FROM attributes
WINDOW in_order AS (
    PARTITION BY aircraft_id, attribute ORDER BY sequence_number, effective_from, cdc_event_id NULLS FIRST
)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
