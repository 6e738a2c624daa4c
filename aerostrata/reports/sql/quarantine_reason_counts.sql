SELECT quarantine_reason, count(*) AS record_count, count(*) / sum(count(*)) OVER () AS share
FROM flight_events_quarantine
GROUP BY quarantine_reason
