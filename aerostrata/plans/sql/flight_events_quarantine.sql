SELECT *
FROM split_invalid_flights
WHERE quarantine_reason IS NOT NULL
