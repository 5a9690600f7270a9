-- Fare fields of valid trips numbered like the replay events; empty amounts are 0.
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
), numbered AS (
  SELECT row_number() OVER (ORDER BY t.file, t.line_no) AS ride_id, p.f, t.pickup_time
  FROM trips t JOIN trip_parsed p ON t.file = p.file AND t.line_no = p.line_no
)
SELECT ride_id, f[1] AS medallion, f[2] AS license_id, pickup_time AS start_time, f[11] AS payment_type,
       CASE WHEN f[15] = '' THEN CAST(0 AS FLOAT) ELSE TRY_CAST(f[15] AS FLOAT) END AS tip,
       CASE WHEN f[16] = '' THEN CAST(0 AS FLOAT) ELSE TRY_CAST(f[16] AS FLOAT) END AS tolls,
       CASE WHEN f[17] = '' THEN CAST(0 AS FLOAT) ELSE TRY_CAST(f[17] AS FLOAT) END AS total_fare
FROM numbered
