SELECT CAST(scheduled_departure_utc AS DATE) AS flight_date, airline_code, origin_airport, destination_airport, status,
       count(*) AS flight_count,
       count(*) FILTER (delay_minutes > 15) AS delayed_flight_count,
       count(*) FILTER (delay_minutes <= 15) AS on_time_flight_count,
       CAST((200 * sum(delay_minutes) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS average_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes
FROM flight_events_clean
GROUP BY ALL
