WITH cells AS (
    SELECT 'flight_events' AS table_name, *
    FROM (SELECT * EXCLUDE (delay_minutes, batch_id) FROM flight_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_events' AS table_name, *
    FROM (SELECT weather_event_id, airport_code, observation_time_utc, weather_condition, source_system
          FROM weather_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'baggage_events' AS table_name, *
    FROM (SELECT * EXCLUDE (batch_id) FROM baggage_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'aircraft_cdc_events' AS table_name, *
    FROM (SELECT * EXCLUDE (seat_capacity, sequence_number, batch_id) FROM aircraft_cdc_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
text_columns AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('flight_events', 'weather_events', 'baggage_events', 'aircraft_cdc_events')
      AND data_type = 'VARCHAR'
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
       count(DISTINCT cell) AS distinct_count,
       CAST(max(length(cell)) AS INTEGER) AS maximum_length
FROM text_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
