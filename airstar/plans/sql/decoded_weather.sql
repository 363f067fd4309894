-- Decodes the weather rows of whatever is bound to json_entries.
SELECT entry_id, city, ingested_at, log_order, json_transform(payload_json, '{
  "coord": {"lon": "DOUBLE", "lat": "DOUBLE"},
  "weather": [{"id": "BIGINT", "main": "VARCHAR", "description": "VARCHAR", "icon": "VARCHAR"}],
  "base": "VARCHAR",
  "main": {"temp": "DOUBLE", "feels_like": "DOUBLE", "temp_min": "DOUBLE", "temp_max": "DOUBLE",
           "pressure": "BIGINT", "humidity": "BIGINT", "sea_level": "BIGINT", "grnd_level": "BIGINT"},
  "visibility": "BIGINT",
  "dt": "BIGINT",
  "sys": {"country": "VARCHAR", "sunrise": "BIGINT", "sunset": "BIGINT"},
  "timezone": "BIGINT"
}') AS payload
FROM json_entries WHERE feed = 'weather'
