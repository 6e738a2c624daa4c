SELECT * EXCLUDE (quarantine_reason)
FROM split_invalid_flights
WHERE quarantine_reason IS NULL
