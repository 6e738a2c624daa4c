WITH snapshot AS (
    SELECT *
    FROM standardize_aircraft
    WHERE aircraft_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY aircraft_id
        ORDER BY tail_number DESC, airline_code DESC, manufacturer DESC, model DESC, seat_capacity DESC,
                 operational_status DESC, in_service_date DESC
    ) = 1
)
SELECT * EXCLUDE (sequence_number, effective_from, cdc_event_id),
       if(aircraft_id IN (SELECT aircraft_id FROM snapshot), 'UPDATED', 'INSERTED') AS merge_action
FROM current_aircraft
UNION ALL
SELECT *, 'KEPT'
FROM snapshot
WHERE aircraft_id NOT IN (SELECT aircraft_id FROM aircraft_changes_clean)
