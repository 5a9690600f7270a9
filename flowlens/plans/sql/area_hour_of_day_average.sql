-- Mean trip total per drop-off cell and UTC hour of day.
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
)
SELECT CASE WHEN isfinite(CAST(dropoff_lon AS DOUBLE)) AND isfinite(CAST(dropoff_lat AS DOUBLE)) THEN CAST(floor((CAST(dropoff_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(dropoff_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS area,
       CAST(hour(dropoff_time) AS INTEGER) AS hour_of_day,
       avg(CAST(total AS DOUBLE)) AS avg_total
FROM trips GROUP BY ALL
