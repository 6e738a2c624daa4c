WITH dates AS (SELECT DISTINCT CAST(effective_from AS DATE) AS snapshot_date FROM aircraft_history),
in_force AS (
    SELECT *
    FROM dates
    JOIN aircraft_history ON effective_from <= snapshot_date AND coalesce(effective_to, 'infinity') > snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, aircraft_id
        ORDER BY sequence_number DESC, effective_from DESC, cdc_event_id DESC
    ) = 1
)
SELECT snapshot_date, airline_code,
       count(*) AS aircraft_count,
       count(*) FILTER (operational_status = 'ACTIVE') AS active_count,
       CAST(coalesce(sum(seat_capacity) FILTER (operational_status = 'ACTIVE'), 0) AS BIGINT) AS active_seats
FROM in_force
GROUP BY ALL
