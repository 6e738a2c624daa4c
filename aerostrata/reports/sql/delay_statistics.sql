SELECT min(delay_minutes) AS minimum_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes,
       CAST((200 * sum(delay_minutes) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100 AS average_delay_minutes
FROM flight_delay_features
