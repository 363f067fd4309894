SELECT 'weather' AS feed, city, ingested_at, to_json(payload)::VARCHAR AS payload_json
FROM (SELECT DISTINCT * FROM weather_log)
UNION ALL
SELECT 'pollution', city, ingested_at, to_json(payload)::VARCHAR FROM (SELECT DISTINCT * FROM pollution_log)
