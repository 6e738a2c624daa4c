SELECT *,
       CASE WHEN event_id IS NULL THEN 'MISSING_EVENT_ID'
            WHEN flight_id IS NULL THEN 'MISSING_FLIGHT_ID'
            WHEN origin_airport IS NULL OR destination_airport IS NULL THEN 'MISSING_AIRPORT'
            WHEN origin_airport = destination_airport THEN 'INVALID_ROUTE'
            WHEN coalesce(status, '') NOT IN ('SCHEDULED', 'BOARDING', 'DELAYED', 'DEPARTED', 'ARRIVED', 'CANCELLED')
                THEN 'INVALID_STATUS'
            WHEN coalesce(delay_minutes, -1) < 0 THEN 'INVALID_DELAY'
       END AS quarantine_reason
FROM standardize_flights
