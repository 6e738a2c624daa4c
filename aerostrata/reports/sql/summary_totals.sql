SELECT count(*) AS summary_rows, CAST(coalesce(sum(flight_count), 0) AS BIGINT) AS summarized_flights
FROM flight_operations_summary
