SELECT *
FROM standardize_aircraft_cdc
WHERE aircraft_id IS NOT NULL AND sequence_number IS NOT NULL AND effective_time_utc IS NOT NULL
