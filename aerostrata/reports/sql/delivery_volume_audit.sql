WITH batches AS (
    SELECT table_name, batch_id, count(*) AS row_count
    FROM (
        SELECT 'flight_events' AS table_name, batch_id FROM flight_events
        UNION ALL SELECT 'weather_events', batch_id FROM weather_events
        UNION ALL SELECT 'aircraft_cdc_events', batch_id FROM aircraft_cdc_events
        UNION ALL SELECT 'baggage_events', batch_id FROM baggage_events
    )
    WHERE batch_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *,
           TRY_CAST(batch_id::HUGEINT - lag(batch_id) OVER (PARTITION BY table_name ORDER BY batch_id) AS BIGINT) - 1
               AS skipped_batches,
           (SELECT median(e.row_count) FROM batches e
            WHERE e.table_name = b.table_name AND b.batch_id::HUGEINT - e.batch_id IN (4, 8, 12, 16, 20, 24, 28))
               AS usual_rows
    FROM batches b
)
SELECT *, row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2 AS is_unusual
FROM compared
