-- with: weather_entries=extended_weather, pollution_entries=extended_pollution, refresh_star
SELECT * FROM refresh_star
