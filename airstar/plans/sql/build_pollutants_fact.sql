-- with: star_observations, star_readings, build_date_dim, build_weather_dim, build_location_dim
WITH distinct_readings AS (
  SELECT city, date_trunc('hour', dt) AS date_time, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
         min(log_order) AS reading_seen
  FROM star_readings GROUP BY ALL
), conditions AS (
  SELECT city, weather_id, min(log_order) AS condition_seen FROM star_observations GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY date_sk, location_sk, condition_seen, reading_seen) - 1 AS pollutants_sk,
       location_sk, weather_sk, date_sk, aqi AS pollution_main_aqi,
       COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$') AS 'pollution_components_\1'
FROM distinct_readings
JOIN conditions c USING (city)
JOIN build_date_dim USING (date_time)
JOIN build_location_dim USING (city)
JOIN build_weather_dim w ON w.weather_id IS NOT DISTINCT FROM c.weather_id
