-- with: date_dim=build_date_dim, weather_dim=build_weather_dim, location_dim=build_location_dim
-- with: weather_fact=build_weather_fact, pollutants_fact=build_pollutants_fact, star_listing
SELECT * FROM star_listing
