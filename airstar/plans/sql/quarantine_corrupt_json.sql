WITH texts AS (
  SELECT 'log_files' AS source_table, file_id AS source_id, file_text AS text, 'OBJECT' AS shape FROM log_files
  UNION ALL SELECT 'feed_responses', response_id, body, 'OBJECT' FROM feed_responses WHERE http_status = 200
  UNION ALL SELECT 'geocode_responses', response_id, body, 'ARRAY' FROM geocode_responses WHERE http_status = 200
)
SELECT source_table, source_id,
       CASE WHEN regexp_full_match(coalesce(text, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(text) THEN 'malformed'
            WHEN json_type(text) <> shape THEN 'wrong_shape'
            ELSE 'valid' END AS verdict,
       coalesce(length(text), 0) AS characters
FROM texts
