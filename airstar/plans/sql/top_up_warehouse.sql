-- with: publish_star
WITH stored AS (
  SELECT 'date_dim' AS table_name, date_sk AS sk, json_array(*COLUMNS(*)) AS content FROM stored_date_dim
  UNION ALL SELECT 'weather_dim', weather_sk, json_array(*COLUMNS(*)) FROM stored_weather_dim
  UNION ALL SELECT 'location_dim', location_sk, json_array(*COLUMNS(*)) FROM stored_location_dim
  UNION ALL SELECT 'weather_fact', weather_fact_sk, json_array(*COLUMNS(*)) FROM stored_weather_fact
  UNION ALL SELECT 'pollutants_fact', pollutants_sk, json_array(*COLUMNS(*)) FROM stored_pollutants_fact
), held AS (
  SELECT table_name, CASE table_name
    WHEN 'date_dim' THEN json_array(date_sk, date_time, date, year, month, day, weekday, hour, is_weekend)
    WHEN 'weather_dim' THEN json_array(weather_sk, weather_id, weather_main, weather_description, weather_icon)
    WHEN 'location_dim' THEN json_array(location_sk, city, sys_country, coord_lon, coord_lat, timezone, base)
    WHEN 'weather_fact' THEN json_array(
      weather_fact_sk, weather_sk, location_sk, date_sk, sunrise_date_sk, sunset_date_sk, main_temp, main_feels_like,
      main_temp_min, main_temp_max, main_pressure, main_humidity, main_sea_level, main_grnd_level, visibility)
    ELSE json_array(pollutants_sk, location_sk, weather_sk, date_sk, *COLUMNS('^pollution_'))
  END AS content
  FROM warehouse_rows
), held_keys AS (
  SELECT table_name, (content ->> 0)::BIGINT AS sk, list(content) AS contents FROM held GROUP BY ALL
)
SELECT publish_star.*, CASE WHEN contents IS NULL THEN 'added' WHEN contents = [content] THEN 'kept' ELSE 'replaced' END AS change
FROM publish_star JOIN stored USING (table_name, sk) LEFT JOIN held_keys USING (table_name, sk)
