WITH RECURSIVE links (airline_code, airport_code, other) AS (
    SELECT airline_code, origin_airport, destination_airport FROM operated_flights WHERE airline_code IS NOT NULL
    UNION
    SELECT airline_code, destination_airport, origin_airport FROM operated_flights WHERE airline_code IS NOT NULL
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.airline_code, r.airport_code, l.other
    FROM reach r
    JOIN links l ON l.airline_code = r.airline_code AND l.airport_code = r.other
)
SELECT airline_code, airport_code, min(other) AS component_id, count(*) AS component_size
FROM reach
GROUP BY ALL
