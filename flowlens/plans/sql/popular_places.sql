-- Busy cells (n >= 20) per 15-minute window sliding by 5 minutes.
WITH placed AS (
  SELECT is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
         CASE WHEN is_start THEN CASE WHEN isfinite(CAST(start_lon AS DOUBLE)) AND isfinite(CAST(start_lat AS DOUBLE)) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END ELSE CASE WHEN isfinite(CAST(end_lon AS DOUBLE)) AND isfinite(CAST(end_lat AS DOUBLE)) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(end_lat AS DOUBLE)) / 0.00125) AS INTEGER) END END AS cell
  FROM ride_events WHERE coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE)), false) AND coalesce(CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND NOT isnan(CAST(end_lon AS DOUBLE)) AND NOT isnan(CAST(end_lat AS DOUBLE)), false)
), windows AS (
  SELECT cell, is_start, to_timestamp((floor(epoch_us(event_time) / 300000000) - k) * 300) AS window_start
  FROM placed, range(3) r(k)
), counted AS (
  SELECT cell, is_start, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS n
  FROM windows GROUP BY ALL
)
SELECT CAST(-74.05 + ((cell % 250 + 250) % 250) * 0.0014 + 0.0007 AS FLOAT) AS lon, CAST(41 - floor(cell / 250) * 0.00125 - 0.000625 AS FLOAT) AS lat, window_end, is_start, n FROM counted WHERE n >= 20
