-- with: hourly_readings
WITH poor AS (
  SELECT *, lag(date_time) OVER (PARTITION BY city ORDER BY date_time) + INTERVAL 1 HOUR
            IS DISTINCT FROM date_time AS opens
  FROM hourly_readings WHERE aqi IN (4, 5)
)
SELECT city, min(date_time) AS first_hour, max(date_time) AS last_hour, count(*) AS duration_hours,
       max(aqi) AS worst_aqi, max(pm2_5) AS peak_pm2_5,
       first(date_time ORDER BY pm2_5 DESC, date_time) FILTER (pm2_5 IS NOT NULL) AS peak_hour
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY date_time) AS episode FROM poor)
GROUP BY city, episode
