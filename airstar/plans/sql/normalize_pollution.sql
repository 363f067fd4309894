-- with: readings
SELECT entry_id, city, dt AS pollution_dt, aqi AS pollution_main_aqi,
       COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3)$') AS 'pollution_components_\1'
FROM readings
