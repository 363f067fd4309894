WITH conditions AS (
  SELECT weather_sk, weather_id, min(weather_sk) OVER member AS survivor, count(*) OVER member AS merged_rows
  FROM stored_weather_dim WINDOW member AS (PARTITION BY weather_id)
), cities AS (
  SELECT location_sk, city, min(location_sk) OVER member AS survivor, count(*) OVER member AS merged_rows
  FROM stored_location_dim WINDOW member AS (PARTITION BY city)
), facts AS (
  SELECT 'weather_fact' AS table_name, weather_fact_sk AS sk, location_sk, weather_sk FROM stored_weather_fact
  UNION ALL SELECT 'pollutants_fact', pollutants_sk, location_sk, weather_sk FROM stored_pollutants_fact
)
SELECT table_name, sk, coalesce(cities.survivor, facts.location_sk) AS location_sk,
       coalesce(conditions.survivor, facts.weather_sk) AS weather_sk, city, weather_id, NULL::BIGINT AS merged_rows
FROM facts LEFT JOIN cities USING (location_sk) LEFT JOIN conditions USING (weather_sk)
UNION ALL SELECT 'weather_dim', survivor, NULL, survivor, NULL, weather_id, merged_rows FROM conditions WHERE weather_sk = survivor
UNION ALL SELECT 'location_dim', survivor, survivor, NULL, city, NULL, merged_rows FROM cities WHERE location_sk = survivor
