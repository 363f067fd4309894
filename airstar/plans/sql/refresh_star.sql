-- with: date_dim=upsert_date_dim, weather_dim=upsert_weather_dim, location_dim=upsert_location_dim
-- with: weather_fact=append_weather_fact, pollutants_fact=append_pollutants_fact, star_listing
SELECT * FROM star_listing
