SELECT airline_code, CAST(delay_minutes > 15 AS INTEGER) AS is_delayed,
       count(DISTINCT flight_id) AS flight_count,
       count(*) AS bag_legs,
       count(*) FILTER (misrouted) AS misrouted_legs,
       1000 * count(*) FILTER (misrouted) / count(*) AS misrouted_per_thousand
FROM bag_legs
LEFT JOIN flight_latest_status USING (flight_id)
GROUP BY ALL
