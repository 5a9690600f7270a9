-- START and END replay events per valid trip numbered in (file, line_no) order.
WITH trip_fields AS (
  SELECT file, line_no, string_split(replace(line, chr(13), ''), ',') AS f FROM trip_lines
), trip_parsed AS (
  SELECT file, line_no, f,
    CASE WHEN len(f) = 17 THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    CASE WHEN len(f) = 17 THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS dropoff_time,
    TRY_CAST(f[7] AS FLOAT) AS pickup_lon, TRY_CAST(f[8] AS FLOAT) AS pickup_lat,
    TRY_CAST(f[9] AS FLOAT) AS dropoff_lon, TRY_CAST(f[10] AS FLOAT) AS dropoff_lat,
    TRY_CAST(f[17] AS FLOAT) AS total
  FROM trip_fields
), trips AS (
  SELECT file, line_no, f[1] AS medallion, f[2] AS license_id, pickup_time, dropoff_time,
         pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, total
  FROM trip_parsed
  WHERE len(f) = 17 AND pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
    AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL
    AND dropoff_lat IS NOT NULL AND total IS NOT NULL
), numbered AS (SELECT row_number() OVER (ORDER BY file, line_no) AS ride_id, * FROM trips)
SELECT ride_id, 'START' AS event, pickup_time AS event_time, TIMESTAMP '1970-01-01 00:00:00' AS other_time,
       pickup_lon AS start_lon, pickup_lat AS start_lat, dropoff_lon AS end_lon, dropoff_lat AS end_lat,
       medallion AS taxi, license_id AS driver FROM numbered
UNION ALL
SELECT ride_id, 'END', dropoff_time, pickup_time, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, medallion, license_id
FROM numbered
