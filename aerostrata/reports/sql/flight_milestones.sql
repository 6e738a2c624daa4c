SELECT flight_id,
       min(event_time_utc) FILTER (status = 'SCHEDULED') AS scheduled_at,
       min(event_time_utc) FILTER (status = 'DELAYED') AS delayed_at,
       min(event_time_utc) FILTER (status = 'BOARDING') AS boarding_at,
       min(event_time_utc) FILTER (status = 'DEPARTED') AS departed_at,
       min(event_time_utc) FILTER (status = 'ARRIVED') AS arrived_at,
       min(event_time_utc) FILTER (status = 'CANCELLED') AS cancelled_at,
       (epoch_us(arrived_at) - epoch_us(departed_at)) / 60e6 AS travel_minutes,
       count(DISTINCT gate) AS gate_count,
       max(delay_minutes) AS maximum_delay_minutes
FROM flight_events_clean
GROUP BY flight_id
