WITH severe AS (
    SELECT airport_code, observation_time_utc AS seen,
           seen > lag(seen) OVER (PARTITION BY airport_code ORDER BY seen) + INTERVAL 3 HOUR AS starts
    FROM weather_events_clean
    WHERE weather_severity = 2 AND observation_time_utc IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY airport_code ORDER BY seen) AS episode FROM severe),
episodes AS (
    SELECT airport_code, min(seen) AS episode_start, max(seen) + INTERVAL 3 HOUR AS episode_end,
           count(*) AS observation_count
    FROM numbered
    GROUP BY airport_code, episode
)
SELECT e.*,
       count(flight_id) AS flight_count,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
       count(*) FILTER (status <> 'CANCELLED' AND delay_minutes > 15) AS delayed_count
FROM episodes e
LEFT JOIN flight_latest_status
       ON origin_airport = airport_code
      AND scheduled_departure_utc >= episode_start
      AND scheduled_departure_utc < episode_end
GROUP BY ALL
