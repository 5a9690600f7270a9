-- Index, type and id from headers, else 'default'.
SELECT map_extract_value(headers, 'stream') AS stream,
       CASE WHEN map_contains(headers, 'index') THEN map_extract_value(headers, 'index') ELSE 'default' END AS index,
       CASE WHEN map_contains(headers, 'type') THEN map_extract_value(headers, 'type') ELSE 'default' END AS doc_type,
       CASE WHEN map_extract_value(headers, 'id') <> '' THEN map_extract_value(headers, 'id') END AS doc_id
FROM envelopes
