-- with: hourly_readings
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY mean_pm2_5 DESC, city))::INT AS place,
       city, valid_hours, mean_pm2_5
FROM (
  SELECT dt::DATE AS date, city, count(*) AS valid_hours, round(avg(pm2_5), 6) AS mean_pm2_5
  FROM hourly_readings WHERE pm2_5 IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
