-- Each ride once: its earliest START row, END row and fare.
WITH s AS (
  SELECT DISTINCT ON (ride_id) * FROM ride_events WHERE is_start ORDER BY ride_id, start_time, taxi_id, driver_id, start_time, passenger_cnt, start_lon, start_lat, end_lon, end_lat
), e AS (
  SELECT DISTINCT ON (ride_id) * FROM ride_events WHERE NOT is_start ORDER BY ride_id, end_time, taxi_id, driver_id, start_time, passenger_cnt, start_lon, start_lat, end_lon, end_lat
), f AS (
  SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, start_time, taxi_id, driver_id, payment_type, tip, tolls, total_fare
), ids AS (SELECT ride_id FROM ride_events UNION SELECT ride_id FROM ride_fares),
rides AS (
  SELECT ids.ride_id, coalesce(s.taxi_id, e.taxi_id, f.taxi_id) AS taxi_id, coalesce(s.driver_id, e.driver_id, f.driver_id) AS driver_id,
         coalesce(s.start_time, e.start_time, f.start_time) AS start_time, e.end_time,
         coalesce(s.start_lon, e.start_lon) AS start_lon, coalesce(s.start_lat, e.start_lat) AS start_lat,
         coalesce(s.end_lon, e.end_lon) AS end_lon, coalesce(s.end_lat, e.end_lat) AS end_lat,
         coalesce(s.passenger_cnt, e.passenger_cnt) AS passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare,
         s.ride_id IS NOT NULL AS has_start, e.ride_id IS NOT NULL AS has_end, f.ride_id IS NOT NULL AS has_fare
  FROM ids LEFT JOIN s USING (ride_id) LEFT JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)
)
SELECT ride_id, taxi_id, driver_id, start_time, end_time, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS minutes,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, payment_type, tip, tolls, total_fare, has_start, has_end, has_fare
FROM rides
