SELECT aircraft_id, sequence_number, cdc_event_id, operation,
       effective_time_utc AS effective_from,
       lead(effective_time_utc) OVER in_order AS effective_to,
       lead(effective_time_utc) OVER in_order IS NULL AND coalesce(operation <> 'DELETE', false) AS is_current
FROM aircraft_changes_clean
WINDOW in_order AS (PARTITION BY aircraft_id ORDER BY sequence_number, effective_time_utc, cdc_event_id NULLS FIRST)
