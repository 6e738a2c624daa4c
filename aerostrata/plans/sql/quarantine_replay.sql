WITH listed AS (
    SELECT route_id,
           list_distinct(list(upper(trim(origin_airport, ' ')))) AS origins,
           list_distinct(list(upper(trim(destination_airport, ' ')))) AS destinations
    FROM routes
    GROUP BY ALL
),
repaired AS (
    SELECT q.* EXCLUDE (quarantine_reason) REPLACE (
               coalesce(origin_airport, if(len(origins) = 1, origins[1], NULL)) AS origin_airport,
               coalesce(destination_airport, if(len(destinations) = 1, destinations[1], NULL)) AS destination_airport
           )
    FROM flight_events_quarantine q
    JOIN listed USING (route_id)
    WHERE quarantine_reason = 'MISSING_AIRPORT'
)
SELECT *
FROM repaired
WHERE origin_airport <> destination_airport
  AND status IN ('SCHEDULED', 'BOARDING', 'DELAYED', 'DEPARTED', 'ARRIVED', 'CANCELLED')
  AND delay_minutes >= 0
  AND event_id NOT IN (SELECT event_id FROM flight_events_clean)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time_utc DESC, batch_id DESC, flight_id DESC, airline_code DESC, flight_number DESC,
             route_id DESC, origin_airport DESC, destination_airport DESC, aircraft_id DESC,
             scheduled_departure_utc DESC, scheduled_arrival_utc DESC, gate DESC, status DESC, delay_minutes DESC,
             source_system DESC
) = 1
