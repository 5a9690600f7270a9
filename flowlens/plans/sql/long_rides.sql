-- START rows with no END strictly within 120 minutes.
WITH s AS (
  SELECT DISTINCT ON (ride_id) * FROM (SELECT DISTINCT * FROM ride_events WHERE is_start) ORDER BY ride_id, start_time
)
SELECT s.* FROM s
WHERE NOT EXISTS (SELECT 1 FROM ride_events e WHERE NOT e.is_start AND e.ride_id = s.ride_id
                  AND e.end_time < s.start_time + INTERVAL 120 MINUTE)
