-- with: readings
WITH series AS (
  SELECT city, dt, pm2_5, [co, no, no2, o3, so2, pm2_5, pm10, nh3] AS levels
  FROM readings WHERE dt IS NOT NULL AND len([level FOR level IN levels IF level >= 0]) >= 4
  QUALIFY row_number() OVER (PARTITION BY city, dt ORDER BY entry_id DESC) = 1
), numbered AS (
  SELECT *, lead(dt) OVER in_city AS next_time,
         row_number() OVER in_city - row_number() OVER (PARTITION BY city, levels ORDER BY dt) AS run
  FROM series WINDOW in_city AS (PARTITION BY city ORDER BY dt)
)
SELECT city, min(dt) AS stuck_since, max(dt) AS last_seen_at, epoch(max(dt) - min(dt)) / 3600 AS stuck_hours,
       last(next_time ORDER BY dt) AS changed_at, count(*) AS readings, pm2_5
FROM numbered GROUP BY city, levels, pm2_5, run HAVING stuck_hours >= 1
