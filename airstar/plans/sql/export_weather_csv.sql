SELECT weather_fact_sk, city, sys_country, weather_description,
       observed.date_time, observed.weekday, observed.is_weekend,
       sunrise.date_time AS sunrise_hour, sunset.date_time AS sunset_hour, main_temp, main_humidity, visibility
FROM stored_weather_fact f
LEFT JOIN stored_location_dim USING (location_sk)
LEFT JOIN stored_weather_dim USING (weather_sk)
LEFT JOIN stored_date_dim observed ON observed.date_sk = f.date_sk
LEFT JOIN stored_date_dim sunrise ON sunrise.date_sk = f.sunrise_date_sk
LEFT JOIN stored_date_dim sunset ON sunset.date_sk = f.sunset_date_sk
