SELECT count(*) AS feature_rows,
       count(DISTINCT flight_id) AS distinct_flight_ids,
       count(*) - count(flight_id) AS null_flight_ids,
       count(*) - count(origin_airport) AS null_origins,
       count(*) - count(destination_airport) AS null_destinations,
       count(*) FILTER (delay_minutes < 0) AS negative_delays,
       count(*) - count(*) FILTER (is_delayed IN (0, 1)) AS invalid_flags,
       count(*) - count(distance_miles) AS null_distances,
       count(*) - count(weather_severity) AS null_weather
FROM flight_delay_features
