-- with: observations, hourly_readings
SELECT city, isodow(dt + shift) >= 6 AS is_weekend, hour(dt + shift)::INT AS local_hour, count(*) AS readings,
       avg(pm2_5) AS mean_pm2_5, avg(no2) AS mean_no2, avg(o3) AS mean_o3
FROM hourly_readings
JOIN (
  SELECT city, to_seconds(arg_min(timezone, log_order)) AS shift
  FROM observations WHERE timezone IS NOT NULL GROUP BY city
) USING (city)
GROUP BY ALL
