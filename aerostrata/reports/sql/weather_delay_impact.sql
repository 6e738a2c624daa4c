SELECT weather_severity, weather_condition,
       count(*) AS flight_count,
       avg(is_delayed) AS delay_rate,
       avg(delay_minutes) AS average_delay_minutes,
       list_sort(list(delay_minutes))[(50 * count(*) + 99) // 100] AS median_delay_minutes,
       list_sort(list(delay_minutes))[(90 * count(*) + 99) // 100] AS p90_delay_minutes
FROM flight_features_as_of
GROUP BY ALL
