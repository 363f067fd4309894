SELECT 'weather' AS feed, entry_id, city, city_pos, ingested_at, ingested_at::DATE AS ingest_date,
       to_json(payload)::VARCHAR AS payload_json, payload.dt AS dt, coalesce(len(payload.weather), 0)::INT AS elements
FROM weather_log
UNION ALL
SELECT 'pollution', entry_id, city, city_pos, ingested_at, ingested_at::DATE,
       to_json(payload)::VARCHAR, payload.list[1].dt, coalesce(len(payload.list), 0)::INT
FROM pollution_log
