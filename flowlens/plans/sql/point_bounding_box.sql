-- Minimum and maximum per dimension, NaN ignored.
SELECT CAST(i - 1 AS INTEGER) AS dim, min(v) FILTER (WHERE NOT isnan(v)) AS lo, max(v) FILTER (WHERE NOT isnan(v)) AS hi
FROM (SELECT unnest(coords) AS v, generate_subscripts(coords, 1) AS i FROM points) GROUP BY i
