WITH legs AS (
    SELECT *, epoch_us(expected_arrival) - epoch_us(expected_departure) BETWEEN 1 AND 72 * 3600e6 AS is_possible
    FROM operated_flights
    WHERE aircraft_id IS NOT NULL AND expected_departure IS NOT NULL AND expected_arrival IS NOT NULL
),
days AS (
    SELECT *, unnest(IF(is_possible, range(date_trunc('day', expected_departure), least(
                  expected_arrival, expected_departure + INTERVAL 72 HOUR), INTERVAL 1 DAY),
                  [date_trunc('day', expected_departure)])) AS midnight
    FROM legs
)
SELECT aircraft_id, CAST(midnight AS DATE) AS flight_date,
       count(*) FILTER (midnight <= expected_departure) AS departure_count,
       sum(IF(is_possible, epoch_us(least(expected_arrival, midnight + INTERVAL 1 DAY))
                           - epoch_us(greatest(expected_departure, midnight)), 0) / 60e6) AS block_minutes,
       count(*) FILTER (NOT is_possible) AS impossible_count
FROM days
GROUP BY ALL
