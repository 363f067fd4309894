-- with: star_observations
SELECT row_number() OVER (ORDER BY log_order) - 1 AS location_sk,
       city, sys_country, coord_lon, coord_lat, timezone, base
FROM (FROM star_observations QUALIFY row_number() OVER (PARTITION BY city ORDER BY log_order) = 1)
