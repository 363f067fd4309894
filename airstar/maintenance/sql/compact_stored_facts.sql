SELECT 'weather_fact' AS table_name, sk, location_sk, weather_sk, date_sk, copies
FROM (
  SELECT * EXCLUDE (weather_fact_sk), min(weather_fact_sk) AS sk, count(*) AS copies
  FROM stored_weather_fact GROUP BY ALL
)
UNION ALL
SELECT 'pollutants_fact', sk, location_sk, weather_sk, date_sk, copies
FROM (
  SELECT * EXCLUDE (pollutants_sk), min(pollutants_sk) AS sk, count(*) AS copies
  FROM stored_pollutants_fact GROUP BY ALL
)
