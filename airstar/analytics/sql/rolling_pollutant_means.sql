-- with: hourly_readings
SELECT city, date_time, avg(pm2_5) OVER last_24 AS pm2_5_24h, count(pm2_5) OVER last_24 AS pm2_5_hours,
       avg(o3) OVER last_8 AS o3_8h, count(o3) OVER last_8 AS o3_hours
FROM hourly_readings
WINDOW last_24 AS (PARTITION BY city ORDER BY date_time RANGE INTERVAL 23 HOURS PRECEDING),
       last_8 AS (PARTITION BY city ORDER BY date_time RANGE INTERVAL 7 HOURS PRECEDING)
