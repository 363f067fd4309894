-- with: hourly_readings
WITH known AS (
  SELECT city, date_time, pm2_5, lead(pm2_5) OVER later AS next_value,
         date_diff('hour', date_time, lead(date_time) OVER later) AS hours
  FROM hourly_readings WHERE pm2_5 IS NOT NULL WINDOW later AS (PARTITION BY city ORDER BY date_time)
)
SELECT city, date_time, pm2_5, false AS is_filled FROM known
UNION ALL
SELECT city, date_time + to_hours(step), (pm2_5 * (hours - step) + next_value * step) / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM known WHERE hours <= 7)
