-- Valid lines typed, invalid lines with an error and null trip columns.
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
SELECT p.file, p.line_no, t.medallion, t.license_id, t.pickup_time, t.dropoff_time, t.pickup_lon, t.pickup_lat,
       t.dropoff_lon, t.dropoff_lat, t.total,
       CASE WHEN len(p.f) <> 17 THEN 'expected 17 fields'
            WHEN p.pickup_time IS NULL THEN 'bad pickup time'
            WHEN p.dropoff_time IS NULL THEN 'bad dropoff time'
            WHEN p.pickup_lon IS NULL OR p.pickup_lat IS NULL THEN 'bad pickup coordinates'
            WHEN p.dropoff_lon IS NULL OR p.dropoff_lat IS NULL THEN 'bad dropoff coordinates'
            WHEN p.total IS NULL THEN 'bad total' END AS error
FROM trip_parsed p LEFT JOIN trips t ON p.file = t.file AND p.line_no = t.line_no
