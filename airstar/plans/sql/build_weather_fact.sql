-- with: star_observations, build_date_dim, build_weather_dim, build_location_dim
WITH facts AS (
  SELECT weather_sk, location_sk,
         observed.date_sk, sunrise.date_sk AS sunrise_date_sk, sunset.date_sk AS sunset_date_sk,
         COLUMNS('^main_'), visibility, min(log_order) AS first_seen
  FROM star_observations o
  JOIN build_location_dim USING (city)
  JOIN build_weather_dim w ON w.weather_id IS NOT DISTINCT FROM o.weather_id
  LEFT JOIN build_date_dim observed ON observed.date_time = date_trunc('hour', dt)
  LEFT JOIN build_date_dim sunrise ON sunrise.date_time = date_trunc('hour', sys_sunrise)
  LEFT JOIN build_date_dim sunset ON sunset.date_time = date_trunc('hour', sys_sunset)
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen) - 1 AS weather_fact_sk, * EXCLUDE (first_seen) FROM facts
