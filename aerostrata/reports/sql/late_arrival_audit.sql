WITH timed (table_name, batch_id, moment) AS (
    SELECT 'flight_events', batch_id, event_time_utc FROM standardize_flights
    UNION ALL SELECT 'weather_events', batch_id, observation_time_utc FROM standardize_weather
    UNION ALL SELECT 'baggage_events', batch_id, event_time_utc FROM standardize_baggage
),
marked AS (
    SELECT *, max(moment) OVER earlier_batches AS high_water_utc
    FROM timed
    WHERE batch_id IS NOT NULL AND moment IS NOT NULL
    WINDOW earlier_batches AS (PARTITION BY table_name ORDER BY batch_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT table_name, batch_id, count(*) AS row_count, high_water_utc,
       count(*) FILTER (moment < high_water_utc) AS late_rows,
       max(epoch_us(high_water_utc) - epoch_us(moment)) FILTER (moment < high_water_utc) / 1e6
           AS maximum_lateness_seconds
FROM marked
GROUP BY ALL
