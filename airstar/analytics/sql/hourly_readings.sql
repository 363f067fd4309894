-- Each city's latest reading of every hour, with negative levels as null.
-- with: readings
SELECT city, date_trunc('hour', dt) AS date_time, dt, aqi,
       if(COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$') >= 0, COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$'), NULL)
FROM readings WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date_time ORDER BY dt DESC, entry_id DESC) = 1
