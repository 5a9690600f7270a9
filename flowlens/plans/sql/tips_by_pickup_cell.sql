-- Tips and fares per pick-up cell and hour of day.
WITH s AS (SELECT DISTINCT * FROM ride_events WHERE is_start), f AS (SELECT DISTINCT * FROM ride_fares)
SELECT CASE WHEN isfinite(CAST(s.start_lon AS DOUBLE)) AND isfinite(CAST(s.start_lat AS DOUBLE)) THEN CAST(floor((CAST(s.start_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(s.start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS cell, CAST(floor(epoch_us(s.start_time) / 3600000000) % 24 AS INTEGER) AS hour,
       count(DISTINCT s.ride_id) AS rides, sum(CAST(f.tip AS DOUBLE)) AS tips, sum(CAST(f.total_fare AS DOUBLE)) AS fares
FROM s JOIN f ON s.ride_id = f.ride_id
WHERE coalesce(CAST(s.start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(s.start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND NOT isnan(CAST(s.start_lon AS DOUBLE)) AND NOT isnan(CAST(s.start_lat AS DOUBLE)), false)
GROUP BY ALL
