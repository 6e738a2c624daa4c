SELECT is_delayed,
       count(*) AS row_count,
       min(delay_minutes) AS minimum_delay_minutes,
       max(delay_minutes) AS maximum_delay_minutes,
       count(*) FILTER (is_delayed IS NULL OR is_delayed <> if(delay_minutes > 15, 1, 0)) AS incorrect_flags
FROM flight_delay_features
GROUP BY is_delayed
