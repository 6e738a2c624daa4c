WITH RECURSIVE links AS (
    SELECT upper(trim(origin_airport, ' ')) AS origin, upper(trim(destination_airport, ' ')) AS destination,
           min(scheduled_duration_minutes) AS minutes
    FROM routes
    WHERE origin <> destination AND scheduled_duration_minutes BETWEEN 1 AND 2147483647
    GROUP BY ALL
),
-- The quickest walk with each number of legs. No shortest path has more legs than there are origins.
walks AS (
    SELECT *, 1 AS legs FROM links
    UNION ALL
    SELECT w.origin, l.destination, min(w.minutes + l.minutes), legs + 1
    FROM walks w
    JOIN links l ON l.origin = w.destination AND l.destination <> w.origin
    WHERE legs < (SELECT count(DISTINCT origin) FROM links)
    GROUP BY ALL
)
SELECT origin AS origin_airport, destination AS destination_airport, minutes AS total_minutes, legs AS leg_count
FROM walks
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY minutes, legs) = 1
