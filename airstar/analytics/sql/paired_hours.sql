-- with: observations, hourly_readings
WITH hourly_weather AS (
  SELECT city, date_trunc('hour', dt) AS date_time, weather_id,
         main_temp AS temp, main_humidity::DOUBLE AS humidity, main_pressure::DOUBLE AS pressure
  FROM observations QUALIFY row_number() OVER (PARTITION BY city, date_time ORDER BY dt DESC, entry_id DESC) = 1
)
SELECT * FROM hourly_readings JOIN hourly_weather USING (city, date_time)
