WITH counts AS (
    SELECT (SELECT count(*) FROM flight_events) AS bronze_rows,
           (SELECT count(*) FROM flight_events_clean) AS clean_rows,
           (SELECT count(*) FROM flight_events_quarantine) AS quarantined_rows,
           (SELECT count(*) - count(DISTINCT event_id) FROM validate_flights) AS duplicates_removed,
           (SELECT summarized_flights FROM summary_totals) AS summarized_flights,
           (SELECT count(*) FROM flight_delay_features) AS feature_rows
)
SELECT *,
       bronze_rows = clean_rows + quarantined_rows + duplicates_removed AS silver_balanced,
       summarized_flights = clean_rows AS summary_balanced,
       feature_rows = clean_rows AS features_balanced
FROM counts
