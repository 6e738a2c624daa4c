WITH positions AS (
    SELECT upper(trim(airport_code, ' ')) AS airport, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY latitude DESC, longitude DESC) = 1
),
listings AS (
    SELECT route_id, upper(trim(origin_airport, ' ')) AS origin, upper(trim(destination_airport, ' ')) AS destination,
           TRY_CAST(distance_miles AS INTEGER) AS distance_miles
    FROM routes
    WHERE route_id IS NOT NULL
),
listed AS (
    SELECT route_id, count(*) AS listing_count, max(distance_miles) AS distance_miles,
           max(2 * 3958.8 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
           ))) AS great_circle_miles
    FROM listings
    LEFT JOIN positions a ON a.airport = origin
    LEFT JOIN positions b ON b.airport = destination
    GROUP BY ALL
),
flown AS (
    SELECT route_id, flight_id, NOT EXISTS (
        SELECT 1 FROM listings l
        WHERE l.route_id = f.route_id AND origin = f.origin_airport AND destination = f.destination_airport
    ) AS is_off_route
    FROM operated_flights f
)
SELECT route_id, listing_count, count(flight_id) AS flight_count, count(*) FILTER (is_off_route) AS off_route_count,
       distance_miles, great_circle_miles
FROM listed
LEFT JOIN flown USING (route_id)
GROUP BY ALL
