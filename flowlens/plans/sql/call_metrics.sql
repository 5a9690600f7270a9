-- PDD metrics per 5-minute window and dimension set.
WITH pdd AS (
  SELECT DISTINCT ON (event_id, CASE WHEN event_id IS NULL THEN uuid() END) event_id, event_time, route_id, CAST(signaling_event.pdd.pdd AS DOUBLE) AS pdd,
         event_dimensions.country AS country, event_dimensions.direction AS direction,
         event_dimensions.carrier AS carrier, event_dimensions.route AS route,
         DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER) AS day
  FROM call_events
  WHERE signaling_event.event_type = 'pdd' AND signaling_event.pdd.pdd IS NOT NULL
), w AS (SELECT *, CAST(floor(event_time / 300000) * 300000 AS BIGINT) AS window_start FROM pdd)
SELECT 'pdd' AS metric, window_start, window_start + 300000 AS window_end, '5m' AS window_interval,
       CAST(count(*) AS INTEGER) AS samples,
       struct_pack(min := floor(min(pdd) * 100 + 0.5) / 100, p25 := floor(list_sort(list(pdd))[CAST(greatest(ceil(0.25 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100, median := floor(list_sort(list(pdd))[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100, p75 := floor(list_sort(list(pdd))[CAST(greatest(ceil(0.75 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100, p90 := floor(list_sort(list(pdd))[CAST(greatest(ceil(0.9 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100, p95 := floor(list_sort(list(pdd))[CAST(greatest(ceil(0.95 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100, p99 := floor(list_sort(list(pdd))[CAST(greatest(ceil(0.99 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100, max := floor(max(pdd) * 100 + 0.5) / 100, mean := floor(avg(pdd) * 100 + 0.5) / 100, sd := floor(coalesce(stddev_samp(pdd), 0) * 100 + 0.5) / 100,
                   variance := floor(coalesce(var_samp(pdd), 0) * 100 + 0.5) / 100) AS stats,
       struct_pack(bin1 := CAST(count(*) FILTER (WHERE pdd < -2) AS DOUBLE),
                   bin2 := CAST(count(*) FILTER (WHERE pdd >= -2 AND pdd < -1) AS DOUBLE),
                   bin3 := CAST(count(*) FILTER (WHERE pdd >= -1 AND pdd < 0) AS DOUBLE),
                   bin4 := CAST(count(*) FILTER (WHERE pdd >= 0 AND pdd < 1) AS DOUBLE),
                   bin5 := CAST(count(*) FILTER (WHERE pdd >= 1 AND pdd < 2) AS DOUBLE),
                   bin6 := CAST(count(*) FILTER (WHERE pdd >= 2) AS DOUBLE)) AS histogram,
       struct_pack(country := country, direction := direction, carrier := carrier, route := route) AS dimensions,
       rtrim(replace(replace(to_base64(unhex(md5('{' || concat_ws(',',
    CASE WHEN country IS NOT NULL THEN '"country":' || CAST(to_json(country) AS VARCHAR) END,
    CASE WHEN direction IS NOT NULL THEN '"direction":' || CAST(to_json(direction) AS VARCHAR) END,
    CASE WHEN carrier IS NOT NULL THEN '"carrier":' || CAST(to_json(carrier) AS VARCHAR) END,
    CASE WHEN route IS NOT NULL THEN '"route":' || CAST(to_json(route) AS VARCHAR) END) || '}'))), '+', '-'), '/', '_'), '=') AS dimension_hash
FROM w GROUP BY window_start, country, direction, carrier, route
