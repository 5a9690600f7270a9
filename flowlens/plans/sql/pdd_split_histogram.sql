-- PDD counts between the split points -2, -1, 0, 1, 2 per route and UTC day.
WITH pdd AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, route_id, CAST(signaling_event.pdd.pdd AS DOUBLE) AS pdd,
         event_dimensions.country AS country, event_dimensions.direction AS direction,
         event_dimensions.carrier AS carrier, event_dimensions.route AS route,
         DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER) AS day
  FROM call_events
  WHERE signaling_event.event_type = 'pdd' AND signaling_event.pdd.pdd IS NOT NULL
) SELECT route_id, day, CAST(count(*) FILTER (WHERE pdd < -2) AS DOUBLE) AS bin1, CAST(count(*) FILTER (WHERE pdd >= -2 AND pdd < -1) AS DOUBLE) AS bin2, CAST(count(*) FILTER (WHERE pdd >= -1 AND pdd < 0) AS DOUBLE) AS bin3, CAST(count(*) FILTER (WHERE pdd >= 0 AND pdd < 1) AS DOUBLE) AS bin4, CAST(count(*) FILTER (WHERE pdd >= 1 AND pdd < 2) AS DOUBLE) AS bin5, CAST(count(*) FILTER (WHERE pdd >= 2) AS DOUBLE) AS bin6 FROM pdd GROUP BY route_id, day
