SELECT airline_code,
       a.sequence_number IS NOT NULL AS in_fleet,
       operational_status,
       count(*) AS flight_count,
       count(*) FILTER (delay_minutes > 15) AS delayed_count
FROM operated_flights f
JOIN flight_aircraft_as_of a USING (event_id)
WHERE f.aircraft_id IS NOT NULL AND f.scheduled_departure_utc IS NOT NULL
GROUP BY ALL
