WITH facts AS (
  SELECT city, observed.date, main_temp, main_humidity, weather_main,
         date_diff('hour', sunrise.date_time, sunset.date_time) AS daylight,
         count(weather_main) OVER (PARTITION BY city, observed.date, weather_main) AS frequency
  FROM (SELECT DISTINCT * EXCLUDE (weather_fact_sk) FROM stored_weather_fact) f
  JOIN stored_location_dim USING (location_sk)
  JOIN stored_date_dim observed ON observed.date_sk = f.date_sk
  LEFT JOIN stored_weather_dim USING (weather_sk)
  LEFT JOIN stored_date_dim sunrise ON sunrise.date_sk = f.sunrise_date_sk
  LEFT JOIN stored_date_dim sunset ON sunset.date_sk = f.sunset_date_sk
)
SELECT city, date, count(*) AS observations,
       min(main_temp) AS min_temp, avg(main_temp) AS mean_temp, max(main_temp) AS max_temp,
       avg(main_humidity) AS mean_humidity,
       first(weather_main ORDER BY frequency DESC, weather_main) AS usual_condition,
       avg(daylight) FILTER (daylight > 0) AS mean_daylight_hours
FROM facts GROUP BY city, date
