SELECT passenger_id, count(*) AS scan_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_scans
FROM baggage_events_clean
WHERE passenger_id IS NOT NULL
GROUP BY passenger_id
QUALIFY 1000 * scan_estimate >= 2 * total_scans
