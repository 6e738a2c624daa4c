WITH losses AS (
    SELECT airline_code, origin_airport, destination_airport,
           count(*) AS delayed_flight_count, CAST(sum(delay_minutes) AS BIGINT) AS total_delay_minutes
    FROM operated_flights
    WHERE airline_code IS NOT NULL AND delay_minutes > 15
    GROUP BY ALL
)
SELECT airline_code,
       CAST(row_number() OVER worst_first AS INTEGER) AS route_rank,
       * EXCLUDE (airline_code),
       total_delay_minutes / sum(total_delay_minutes) OVER (PARTITION BY airline_code) AS delay_share
FROM losses
WINDOW worst_first AS (PARTITION BY airline_code ORDER BY total_delay_minutes DESC, origin_airport, destination_airport)
QUALIFY route_rank <= 5
