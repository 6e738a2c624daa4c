WITH RECURSIVE late AS (
    SELECT *, coalesce(inbound_delay_minutes > 15 AND connected AND scheduled_ground_minutes <= 180, false) AS knock_on
    FROM aircraft_turnarounds
    WHERE delay_minutes > 15
),
chains AS (
    SELECT flight_id, aircraft_id, delay_minutes, flight_id AS root_flight_id, 0 AS chain_position,
           CAST(delay_minutes AS BIGINT) AS chain_delay_minutes
    FROM late
    WHERE NOT knock_on
    UNION ALL
    SELECT l.flight_id, l.aircraft_id, l.delay_minutes, root_flight_id, chain_position + 1,
           chain_delay_minutes + l.delay_minutes
    FROM chains c
    JOIN late l ON l.previous_flight_id = c.flight_id AND l.knock_on
)
SELECT * FROM chains
