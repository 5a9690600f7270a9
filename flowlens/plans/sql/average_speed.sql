-- Mean speed and count per car.
WITH fields AS (
  SELECT topic, "partition", "offset", value, "timestamp", string_split(CAST(value AS VARCHAR), ',') AS f
  FROM car_messages
), checked AS (
  SELECT *,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty value'
         WHEN len(f) <> 4 THEN 'expected 4 fields'
         WHEN f[1] = '' THEN 'empty car id'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'speed is not an integer'
         WHEN NOT regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR TRY_CAST(f[3] AS DOUBLE) IS NULL THEN 'acceleration is not a number'
         WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR NOT coalesce(TRY_CAST(f[4] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999, false)
              THEN 'time is not epoch milliseconds'
    END AS error
  FROM fields
), decoded AS (
  SELECT topic, "partition", "offset", value, "timestamp",
         CASE WHEN error IS NULL THEN f[1] END AS car_id,
         CASE WHEN error IS NULL THEN CAST(f[2] AS INTEGER) END AS speed,
         CASE WHEN error IS NULL THEN CAST(f[3] AS DOUBLE) END AS acceleration,
         CASE WHEN error IS NULL THEN epoch_ms(CAST(f[4] AS BIGINT)) END AS ts,
         error
  FROM checked
), cars AS (SELECT * FROM decoded WHERE error IS NULL) SELECT car_id, avg(CAST(speed AS DOUBLE)) AS avg_speed, count(*) AS n FROM cars GROUP BY car_id
