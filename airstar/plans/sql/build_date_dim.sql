-- with: star_observations, star_readings
WITH times AS (
  SELECT 0 AS role, log_order, dt AS moment FROM star_readings
  UNION ALL SELECT 1, log_order, dt FROM star_observations
  UNION ALL SELECT 2, log_order, sys_sunrise FROM star_observations
  UNION ALL SELECT 3, log_order, sys_sunset FROM star_observations
), hours AS (
  SELECT date_trunc('hour', moment) AS date_time, min([role] || log_order) AS first_seen
  FROM times WHERE moment IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY first_seen) - 1 AS date_sk, date_time, date_time::DATE AS date,
       year(date_time)::INT AS year, month(date_time)::INT AS month, day(date_time)::INT AS day,
       dayname(date_time) AS weekday, hour(date_time)::INT AS hour, isodow(date_time) >= 6 AS is_weekend
FROM hours
