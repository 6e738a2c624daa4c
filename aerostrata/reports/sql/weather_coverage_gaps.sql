WITH neighbours AS (
    SELECT airport_code,
           lag(observation_time_utc) OVER (PARTITION BY airport_code ORDER BY observation_time_utc) AS gap_start,
           observation_time_utc AS gap_end
    FROM weather_events_clean
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM neighbours
WHERE gap_end > gap_start + INTERVAL 6 HOUR
