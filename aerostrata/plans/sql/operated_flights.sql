SELECT *,
       scheduled_departure_utc + to_minutes(delay_minutes) AS expected_departure,
       scheduled_arrival_utc + to_minutes(delay_minutes) AS expected_arrival
FROM flight_latest_status
WHERE status <> 'CANCELLED'
