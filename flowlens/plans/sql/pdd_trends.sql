-- Slope per day through the daily mean delays of each dimension set.
WITH pdd AS (
  SELECT event_id, event_time, CAST(signaling_event.pdd.pdd AS DOUBLE) AS pdd, event_dimensions.country AS country,
         event_dimensions.direction AS direction, event_dimensions.carrier AS carrier, event_dimensions.route AS route
  FROM call_events
  WHERE signaling_event.event_type = 'pdd' AND signaling_event.pdd.pdd IS NOT NULL AND event_time IS NOT NULL
), samples AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER) AS day
  FROM (SELECT DISTINCT ON (event_id) * FROM pdd WHERE event_id IS NOT NULL UNION ALL SELECT * FROM pdd WHERE event_id IS NULL)
), days AS (
  SELECT country, direction, carrier, route, day, count(*) AS n, sum(pdd) AS total FROM samples GROUP BY ALL
)
SELECT country, direction, carrier, route, sum(n) AS samples, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       sum(total) / sum(n) AS mean, CASE WHEN count(*) > 1 THEN regr_slope(total / n, date_diff('day', DATE '1970-01-01', day)) END AS trend
FROM days GROUP BY ALL
