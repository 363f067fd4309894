-- with: json_entries=file_entries, weather_entries=decoded_weather, pollution_entries=decoded_pollution, build_star
SELECT * FROM build_star
