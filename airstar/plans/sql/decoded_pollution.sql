-- Decodes the pollution rows of whatever is bound to json_entries.
SELECT entry_id, city, ingested_at, log_order, json_transform(payload_json, '{
  "coord": {"lon": "DOUBLE", "lat": "DOUBLE"},
  "list": [{"dt": "BIGINT", "main": {"aqi": "BIGINT"},
            "components": {"co": "DOUBLE", "no": "DOUBLE", "no2": "DOUBLE", "o3": "DOUBLE",
                           "so2": "DOUBLE", "pm2_5": "DOUBLE", "pm10": "DOUBLE", "nh3": "DOUBLE"}}]
}') AS payload
FROM json_entries WHERE feed = 'pollution'
