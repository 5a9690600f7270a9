-- Well-formed alerts.
WITH a AS (SELECT string_split(CAST(body AS VARCHAR), ',') AS f FROM envelopes WHERE map_extract_value(headers, 'stream') = 'alerts')
SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS msg, f[3] AS continent, f[4] AS country FROM a
WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
