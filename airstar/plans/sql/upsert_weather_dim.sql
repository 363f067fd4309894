-- with: build_weather_dim
SELECT * FROM stored_weather_dim
UNION ALL
SELECT * REPLACE ((SELECT coalesce(max(weather_sk), -1) FROM stored_weather_dim)
                  + row_number() OVER (ORDER BY weather_sk) AS weather_sk)
FROM build_weather_dim built ANTI JOIN stored_weather_dim held ON held.weather_id IS NOT DISTINCT FROM built.weather_id
