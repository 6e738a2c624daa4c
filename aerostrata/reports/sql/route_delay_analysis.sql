SELECT origin_airport, destination_airport,
       count(*) AS flight_count,
       count(*) FILTER (delay_minutes > 15) AS delayed_flight_count,
       CAST((20000 * sum(is_delayed) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS delay_rate_percent,
       CAST((200 * sum(delay_minutes) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS average_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes
FROM flight_delay_features
GROUP BY ALL
