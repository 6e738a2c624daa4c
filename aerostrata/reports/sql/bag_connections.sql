WITH legs AS (
    SELECT *, row_number() OVER (PARTITION BY bag_tag_id ORDER BY scheduled_departure_utc, flight_id) AS number
    FROM bag_legs
    JOIN flight_latest_status USING (flight_id)
    WHERE scheduled_departure_utc IS NOT NULL AND scheduled_arrival_utc IS NOT NULL
)
SELECT i.flight_id AS inbound_flight_id, o.flight_id AS outbound_flight_id, o.origin_airport AS airport_code,
       count(*) AS bag_count,
       count(*) FILTER (i.misrouted OR o.misrouted) AS misrouted_count,
       min(epoch_us(o.scheduled_departure_utc) - epoch_us(i.scheduled_arrival_utc)) / 60e6 AS scheduled_minutes,
       scheduled_minutes + min(o.delay_minutes) - min(i.delay_minutes) AS expected_minutes
FROM legs i
JOIN legs o ON o.bag_tag_id = i.bag_tag_id AND o.number = i.number + 1 AND o.origin_airport = i.destination_airport
GROUP BY 1, 2, 3
