-- The ride log in replay order with a gapless position.
SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, ride_id NULLS FIRST, is_start NULLS FIRST,
         start_time NULLS FIRST, end_time NULLS FIRST, start_lon NULLS FIRST, start_lat NULLS FIRST,
         end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST, taxi_id NULLS FIRST,
         driver_id NULLS FIRST) AS position, *
FROM (SELECT CASE WHEN is_start THEN start_time WHEN NOT is_start THEN end_time END AS event_time, * FROM ride_events)
