SELECT count(*) AS total_flights,
       count(*) FILTER (delay_minutes > 15) AS delayed_flights,
       count(*) FILTER (delay_minutes <= 15) AS on_time_flights,
       CAST((20000 * sum(is_delayed) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS delay_rate_percent
FROM flight_delay_features
