WITH received AS (
    SELECT batch_id, source_system, count(*) AS received_rows, count(quarantine_reason) AS quarantined_rows
    FROM split_invalid_flights
    GROUP BY ALL
),
kept AS (SELECT batch_id, source_system, count(*) AS kept_rows FROM flight_events_clean GROUP BY ALL)
SELECT r.batch_id, r.source_system, received_rows,
       coalesce(kept_rows, 0) AS clean_rows,
       quarantined_rows,
       received_rows - clean_rows - quarantined_rows AS duplicate_rows,
       quarantined_rows / received_rows AS quarantine_rate
FROM received r
LEFT JOIN kept k ON k.batch_id IS NOT DISTINCT FROM r.batch_id AND k.source_system IS NOT DISTINCT FROM r.source_system
