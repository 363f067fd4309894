-- with: hourly_readings
SELECT city, pollutant, count(*) AS valid_hours, min(date_time) AS first_hour, max(date_time) AS last_hour,
       avg(level) AS mean_level,
       regr_slope(level, date_diff('hour', TIMESTAMP '2025-01-01', date_time) / 24) AS change_per_day
FROM hourly_readings UNPIVOT (level FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
GROUP BY ALL HAVING count(*) >= 2
