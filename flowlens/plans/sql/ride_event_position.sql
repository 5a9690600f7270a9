-- Time and place of each ride event.
SELECT ride_id, is_start,
       CASE WHEN is_start THEN start_time WHEN NOT is_start THEN end_time END AS event_time,
       CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS lon,
       CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS lat
FROM ride_events
