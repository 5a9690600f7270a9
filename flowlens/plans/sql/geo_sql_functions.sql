-- START events per in-bounds start cell with the cell centre.
SELECT CASE WHEN isfinite(CAST(start_lon AS DOUBLE)) AND isfinite(CAST(start_lat AS DOUBLE)) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS cell, CAST(-74.05 + ((CASE WHEN isfinite(CAST(start_lon AS DOUBLE)) AND isfinite(CAST(start_lat AS DOUBLE)) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END % 250 + 250) % 250) * 0.0014 + 0.0007 AS FLOAT) AS lon,
       CAST(41 - floor(CASE WHEN isfinite(CAST(start_lon AS DOUBLE)) AND isfinite(CAST(start_lat AS DOUBLE)) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END / 250) * 0.00125 - 0.000625 AS FLOAT) AS lat, count(*) AS n
FROM ride_events WHERE is_start AND coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE)), false) GROUP BY 1
