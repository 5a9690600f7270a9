-- Every event to the default index and type.
SELECT map_extract_value(headers, 'stream') AS stream, 'default' AS index, 'default' AS doc_type, CAST(NULL AS VARCHAR) AS doc_id FROM envelopes
