-- Equal-width histogram of valid trip totals, 16 buckets, last one closed.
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
), v AS (SELECT CAST(total AS DOUBLE) AS x FROM trips),
s AS (SELECT min(x) AS m, max(x) AS mx, (max(x) - min(x)) / 16 AS w FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bucket FROM range(16) t(i)),
frame AS (
  SELECT bucket,
         CASE WHEN s.m = s.mx THEN s.m ELSE s.m + bucket * s.w END AS lo,
         CASE WHEN s.m = s.mx THEN s.mx WHEN bucket = 15 THEN s.mx ELSE s.m + (bucket + 1) * s.w END AS hi
  FROM b, s WHERE bucket = 0 OR s.m <> s.mx
)
SELECT f.bucket, f.lo, f.hi,
       (SELECT count(*) FROM v WHERE (v.x >= f.lo AND (v.x < f.hi OR (f.bucket = 15 AND v.x <= f.hi)))
                                  OR (f.lo = f.hi AND v.x = f.lo)) AS n
FROM frame f
