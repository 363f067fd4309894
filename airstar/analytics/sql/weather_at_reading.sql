-- with: observations, readings
SELECT r.entry_id, r.city, r.dt AS reading_at, aqi, pm2_5,
       o.entry_id AS weather_entry_id, o.dt AS observed_at, weather_id, main_temp, main_humidity
FROM readings r
LEFT JOIN observations o ON o.city = r.city AND o.dt BETWEEN r.dt - INTERVAL 2 HOURS AND r.dt
WHERE r.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.entry_id ORDER BY o.dt DESC, o.entry_id DESC) = 1
