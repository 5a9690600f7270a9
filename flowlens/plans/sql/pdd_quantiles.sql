-- Exact rounded PDD quantiles per route and UTC day.
WITH pdd AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, route_id, CAST(signaling_event.pdd.pdd AS DOUBLE) AS pdd,
         event_dimensions.country AS country, event_dimensions.direction AS direction,
         event_dimensions.carrier AS carrier, event_dimensions.route AS route,
         DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER) AS day
  FROM call_events
  WHERE signaling_event.event_type = 'pdd' AND signaling_event.pdd.pdd IS NOT NULL
) SELECT route_id, day, count(*) AS samples, floor(min(pdd) * 100 + 0.5) / 100 AS min, floor(list_sort(list(pdd))[CAST(greatest(ceil(0.25 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100 AS p25, floor(list_sort(list(pdd))[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100 AS median, floor(list_sort(list(pdd))[CAST(greatest(ceil(0.75 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100 AS p75, floor(list_sort(list(pdd))[CAST(greatest(ceil(0.9 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100 AS p90, floor(list_sort(list(pdd))[CAST(greatest(ceil(0.95 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100 AS p95, floor(list_sort(list(pdd))[CAST(greatest(ceil(0.99 * count(*)), 1) AS BIGINT)] * 100 + 0.5) / 100 AS p99, floor(max(pdd) * 100 + 0.5) / 100 AS max FROM pdd GROUP BY route_id, day
