WITH flown AS (SELECT * FROM operated_flights WHERE scheduled_arrival_utc > scheduled_departure_utc),
changes (airline_code, moment, change) AS (
    SELECT airline_code, expected_departure, 1 FROM flown
    UNION ALL SELECT airline_code, expected_arrival, -1 FROM flown
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY airline_code ORDER BY moment) AS under_way FROM changes)
SELECT airline_code,
       count(*) FILTER (change = 1) AS flight_count,
       CAST(max(under_way) AS BIGINT) AS peak_flights,
       first(moment ORDER BY under_way DESC, moment) AS peak_start
FROM levels
GROUP BY ALL
