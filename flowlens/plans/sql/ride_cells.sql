-- Bounds flags and grid cells of every ride event.
SELECT ride_id, is_start, coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND NOT isnan(CAST(start_lon AS DOUBLE)) AND NOT isnan(CAST(start_lat AS DOUBLE)), false) AS start_in_bounds, coalesce(CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND NOT isnan(CAST(end_lon AS DOUBLE)) AND NOT isnan(CAST(end_lat AS DOUBLE)), false) AS end_in_bounds,
       CASE WHEN isfinite(CAST(start_lon AS DOUBLE)) AND isfinite(CAST(start_lat AS DOUBLE)) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS start_cell, CASE WHEN isfinite(CAST(end_lon AS DOUBLE)) AND isfinite(CAST(end_lat AS DOUBLE)) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.05) / 0.0014) + 250 * floor((41 - CAST(end_lat AS DOUBLE)) / 0.00125) AS INTEGER) END AS end_cell
FROM ride_events
