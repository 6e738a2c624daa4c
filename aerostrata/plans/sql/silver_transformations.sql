SELECT 'flight_events_clean' AS dataset, count(*) AS row_count FROM flight_events_clean
UNION ALL SELECT 'flight_events_quarantine', count(*) FROM flight_events_quarantine
UNION ALL SELECT 'weather_events_clean', count(*) FROM weather_events_clean
UNION ALL SELECT 'baggage_events_clean', count(*) FROM baggage_events_clean
UNION ALL SELECT 'aircraft_history', count(*) FROM aircraft_history
UNION ALL SELECT 'current_aircraft', count(*) FROM current_aircraft
