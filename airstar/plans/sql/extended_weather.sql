-- with: json_entries=polled_entries, decoded_weather
SELECT entry_id, city, ingested_at, [city_pos, entry_id] AS log_order, payload FROM weather_log
UNION ALL SELECT * FROM decoded_weather
