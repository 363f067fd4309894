-- with: star_readings
SELECT city, date_time::DATE AS date, count(*) AS readings,
       avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5, max(aqi) AS worst_aqi
FROM (
  SELECT DISTINCT city, date_trunc('hour', dt) AS date_time, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
  FROM star_readings WHERE dt IS NOT NULL
)
GROUP BY ALL
