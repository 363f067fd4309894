WITH members AS (
  SELECT 'date_sk' AS member_key, date_sk AS sk FROM stored_date_dim
  UNION ALL SELECT 'weather_sk', weather_sk FROM stored_weather_dim
  UNION ALL SELECT 'location_sk', location_sk FROM stored_location_dim
), foreign_keys AS (
  SELECT 'weather_fact' AS table_name,
         unnest(['weather_sk', 'location_sk', 'date_sk', 'sunrise_date_sk', 'sunset_date_sk']) AS column_name
  UNION ALL SELECT 'pollutants_fact', unnest(['weather_sk', 'location_sk', 'date_sk'])
), pointers AS (
  SELECT 'weather_fact' AS table_name, weather_fact_sk AS fact, column_name, target FROM stored_weather_fact
  UNPIVOT INCLUDE NULLS (target FOR column_name IN (weather_sk, location_sk, date_sk, sunrise_date_sk, sunset_date_sk))
  UNION ALL
  SELECT 'pollutants_fact', pollutants_sk, column_name, target FROM stored_pollutants_fact
  UNPIVOT INCLUDE NULLS (target FOR column_name IN (weather_sk, location_sk, date_sk))
), key_checks AS (
  SELECT table_name, column_name, count(fact) AS total_rows, count(fact) - count(target) AS null_key,
         count(target) - count(sk) AS dangling_key
  FROM foreign_keys
  LEFT JOIN pointers USING (table_name, column_name)
  LEFT JOIN members ON sk = target AND member_key = regexp_replace(column_name, '^sun(rise|set)_', '')
  GROUP BY ALL
)
SELECT table_name, column_name, problem, bad_rows, total_rows
FROM key_checks UNPIVOT (bad_rows FOR problem IN (null_key, dangling_key))
UNION ALL
SELECT 'date_dim', 'date_time', 'repeated', count(*) - count(DISTINCT [date_time]), count(*) FROM stored_date_dim
UNION ALL
SELECT 'weather_dim', 'weather_id', 'repeated', count(*) - count(DISTINCT [weather_id]), count(*)
FROM stored_weather_dim
UNION ALL
SELECT 'location_dim', 'city', 'repeated', count(*) - count(DISTINCT [city]), count(*) FROM stored_location_dim
UNION ALL
SELECT 'weather_fact', 'weather_fact_sk', 'repeated', count(*) - count(DISTINCT content), count(*)
FROM (SELECT * EXCLUDE (weather_fact_sk) FROM stored_weather_fact) content
UNION ALL
SELECT 'pollutants_fact', 'pollutants_sk', 'repeated', count(*) - count(DISTINCT content), count(*)
FROM (SELECT * EXCLUDE (pollutants_sk) FROM stored_pollutants_fact) content
