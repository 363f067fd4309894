-- with: hourly_readings
WITH centred AS (
  SELECT city, date_time, pm2_5, median(pm2_5) OVER (PARTITION BY city) AS city_median FROM hourly_readings
), scaled AS (
  SELECT *, median(abs(pm2_5 - city_median)) OVER (PARTITION BY city) AS city_spread FROM centred
)
SELECT *, (pm2_5 - city_median) / city_spread AS score FROM scaled WHERE city_spread > 0 AND round(score, 6) > 6
