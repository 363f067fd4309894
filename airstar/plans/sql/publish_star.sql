WITH facts AS (
  SELECT 'weather_fact' AS table_name, weather_fact_sk AS sk, location_sk, weather_sk, date_sk, main_temp AS measure
  FROM stored_weather_fact
  UNION ALL
  SELECT 'pollutants_fact', pollutants_sk, location_sk, weather_sk, date_sk, pollution_components_pm2_5
  FROM stored_pollutants_fact
)
SELECT table_name, sk, city, weather_id, date_time, measure
FROM facts
LEFT JOIN stored_location_dim USING (location_sk)
LEFT JOIN stored_weather_dim USING (weather_sk)
LEFT JOIN stored_date_dim USING (date_sk)
UNION ALL SELECT 'date_dim', date_sk, NULL, NULL, date_time, NULL FROM stored_date_dim
UNION ALL SELECT 'weather_dim', weather_sk, NULL, weather_id, NULL, NULL FROM stored_weather_dim
UNION ALL SELECT 'location_dim', location_sk, city, NULL, NULL, NULL FROM stored_location_dim
