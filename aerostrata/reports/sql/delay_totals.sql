SELECT count(*) AS feature_rows,
       count(*) FILTER (is_delayed = 1) AS delayed_flights,
       count(*) FILTER (is_delayed = 0) AS on_time_flights
FROM flight_delay_features
