-- Rounded PDD mean, sample variance and standard deviation per route and UTC day.
WITH pdd AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, route_id, CAST(signaling_event.pdd.pdd AS DOUBLE) AS pdd,
         event_dimensions.country AS country, event_dimensions.direction AS direction,
         event_dimensions.carrier AS carrier, event_dimensions.route AS route,
         DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER) AS day
  FROM call_events
  WHERE signaling_event.event_type = 'pdd' AND signaling_event.pdd.pdd IS NOT NULL
) SELECT route_id, day, count(*) AS samples, floor(avg(pdd) * 100 + 0.5) / 100 AS mean, floor(coalesce(var_samp(pdd), 0) * 100 + 0.5) / 100 AS variance, floor(coalesce(stddev_samp(pdd), 0) * 100 + 0.5) / 100 AS sd FROM pdd GROUP BY route_id, day
