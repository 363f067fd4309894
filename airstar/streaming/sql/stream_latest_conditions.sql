-- with: observations, readings
SELECT city, o.dt AS observed_at, weather_id, main_temp, main_humidity, r.dt AS reading_at, aqi, pm2_5
FROM (
  FROM observations WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY dt DESC, entry_id DESC) = 1
) o
FULL JOIN (
  FROM readings WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY dt DESC, entry_id DESC) = 1
) r USING (city)
