WITH objects AS MATERIALIZED (
  SELECT * FROM log_files WHERE try(json_type(file_text)) = 'OBJECT'
), cities AS (
  SELECT file_id, feed, unnest(json_keys(file_text)) AS city, unnest(file_text -> '$.*') AS entries,
         generate_subscripts(json_keys(file_text), 1) - 1 AS city_pos
  FROM objects
), entries AS (
  SELECT file_id, feed, city, city_pos, unnest(entries -> '$[*]') AS entry,
         generate_subscripts(json_extract(entries, '$[*]'), 1) - 1 AS seq,
         if(feed = 'weather', '$.data.dt', '$.data.list[0].dt') AS time_path
  FROM cities
)
SELECT file_id, city_pos, seq, feed, city, try_cast(entry ->> '$.timestamp' AS TIMESTAMP) AS ingested_at,
       CASE WHEN json_type(entry, time_path) IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms((entry ->> time_path)::BIGINT * 1000) END AS observed_at,
       nullif((entry -> '$.data')::VARCHAR, 'null') AS payload_json
FROM entries
WHERE file_id NOT IN (SELECT file_id FROM cities WHERE json_type(entries) IS DISTINCT FROM 'ARRAY')
  AND file_id NOT IN (SELECT file_id FROM entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT')
