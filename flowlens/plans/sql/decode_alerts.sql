-- Alert lines of at least four fields with an integer id.
WITH a AS (SELECT body, string_split(CAST(body AS VARCHAR), ',') AS f FROM envelopes WHERE map_extract_value(headers, 'stream') = 'alerts'),
c AS (
  SELECT *, CASE WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty body'
                 WHEN len(f) < 4 THEN 'expected at least 4 fields'
                 WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'id is not an int' END AS error
  FROM a
)
SELECT CASE WHEN error IS NULL THEN CAST(f[1] AS INTEGER) END AS id, CASE WHEN error IS NULL THEN f[2] END AS msg,
       CASE WHEN error IS NULL THEN f[3] END AS continent, CASE WHEN error IS NULL THEN f[4] END AS country, error FROM c
