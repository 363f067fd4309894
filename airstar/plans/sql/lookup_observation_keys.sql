-- with: observations
SELECT *, (5 - list_count([location_sk, weather_sk, date_sk, sunrise_date_sk, sunset_date_sk]))::INT AS unresolved
FROM (
  SELECT DISTINCT entry_id,
    (SELECT min(location_sk) FROM stored_location_dim l WHERE l.city = o.city) AS location_sk,
    (SELECT min(weather_sk) FROM stored_weather_dim w WHERE w.weather_id IS NOT DISTINCT FROM o.weather_id)
      AS weather_sk,
    (SELECT date_sk FROM stored_date_dim WHERE date_time = date_trunc('hour', dt)) AS date_sk,
    (SELECT date_sk FROM stored_date_dim WHERE date_time = date_trunc('hour', sys_sunrise)) AS sunrise_date_sk,
    (SELECT date_sk FROM stored_date_dim WHERE date_time = date_trunc('hour', sys_sunset)) AS sunset_date_sk
  FROM observations o
)
