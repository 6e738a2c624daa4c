WITH versions AS (SELECT *, coalesce(effective_to, 'infinity') AS ends FROM aircraft_history),
flagged AS (
    SELECT *,
           EXISTS (
               SELECT 1
               FROM versions other
               WHERE other.aircraft_id = own.aircraft_id
                 AND other.cdc_event_id IS DISTINCT FROM own.cdc_event_id
                 AND greatest(other.effective_from, own.effective_from) < least(other.ends, own.ends)
           ) AS is_overlapping
    FROM versions own
)
SELECT aircraft_id,
       count(*) AS version_count,
       count(*) FILTER (ends < effective_from) AS reversed_count,
       count(*) FILTER (ends = effective_from) AS empty_count,
       count(*) FILTER (is_overlapping) AS overlapping_count,
       bool_or(is_current) AS has_current
FROM flagged
GROUP BY ALL
