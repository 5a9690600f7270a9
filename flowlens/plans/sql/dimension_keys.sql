-- Distinct dimension sets with their hash key and event count.
WITH d AS (
  SELECT event_dimensions.country AS country, event_dimensions.direction AS direction,
         event_dimensions.carrier AS carrier, event_dimensions.route AS route
  FROM call_events WHERE event_dimensions IS NOT NULL
)
SELECT country, direction, carrier, route, rtrim(replace(replace(to_base64(unhex(md5('{' || concat_ws(',',
    CASE WHEN country IS NOT NULL THEN '"country":' || CAST(to_json(country) AS VARCHAR) END,
    CASE WHEN direction IS NOT NULL THEN '"direction":' || CAST(to_json(direction) AS VARCHAR) END,
    CASE WHEN carrier IS NOT NULL THEN '"carrier":' || CAST(to_json(carrier) AS VARCHAR) END,
    CASE WHEN route IS NOT NULL THEN '"route":' || CAST(to_json(route) AS VARCHAR) END) || '}'))), '+', '-'), '/', '_'), '=') AS dimension_hash, count(*) AS events FROM d GROUP BY ALL
