-- with: readings
WITH worst AS (
  SELECT *, dt - INTERVAL 2 HOURS >= lag(dt) OVER (PARTITION BY city ORDER BY dt, entry_id) AS opens
  FROM (SELECT DISTINCT * FROM readings WHERE dt IS NOT NULL AND aqi = 5)
)
SELECT city, min(dt) AS started_at, max(dt) AS last_seen_at, count(*) AS entries,
       max(pm2_5) FILTER (pm2_5 >= 0) AS peak_pm2_5
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY dt) AS alert FROM worst)
GROUP BY city, alert
