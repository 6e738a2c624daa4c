SELECT event_id, route_id,
       TRY_CAST(distance_miles AS INTEGER) AS distance_miles,
       TRY_CAST(scheduled_duration_minutes AS INTEGER) AS scheduled_duration_minutes
FROM flight_events_clean
LEFT JOIN routes USING (route_id)
