-- with: star_observations
SELECT row_number() OVER (ORDER BY log_order) - 1 AS weather_sk,
       weather_id, weather_main, weather_description, weather_icon
FROM (FROM star_observations QUALIFY row_number() OVER (PARTITION BY weather_id ORDER BY log_order) = 1)
