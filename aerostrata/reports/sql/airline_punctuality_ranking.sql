WITH weekly AS (
    SELECT CAST(date_trunc('week', scheduled_departure_utc) AS DATE) AS week_start, airline_code,
           count(*) AS flight_count,
           count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
           count(*) FILTER (status <> 'CANCELLED' AND delay_minutes <= 15) AS on_time_count
    FROM flight_latest_status
    WHERE airline_code IS NOT NULL AND scheduled_departure_utc IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, airline_code,
       (SELECT max(airline_name) FROM airlines a WHERE upper(trim(a.airline_code, ' ')) = w.airline_code) AS airline_name,
       flight_count, cancelled_count, on_time_count,
       on_time_count / flight_count AS on_time_rate,
       CAST(rank() OVER (PARTITION BY week_start ORDER BY on_time_rate DESC) AS INTEGER) AS punctuality_rank
FROM weekly w
