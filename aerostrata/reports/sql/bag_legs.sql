SELECT bag_tag_id, flight_id, bool_or(baggage_status = 'MISROUTED') AS misrouted
FROM baggage_events_clean
GROUP BY ALL
