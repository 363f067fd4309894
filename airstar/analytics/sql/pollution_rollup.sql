SELECT CASE grouping(sys_country, city, date) WHEN 0 THEN 'day' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
            ELSE 'total' END AS grain,
       sys_country, city, date, count(*) AS readings,
       avg(pollution_components_pm2_5) FILTER (pollution_components_pm2_5 >= 0) AS mean_pm2_5,
       avg(pollution_components_pm10) FILTER (pollution_components_pm10 >= 0) AS mean_pm10,
       avg(pollution_components_no2) FILTER (pollution_components_no2 >= 0) AS mean_no2,
       max(pollution_main_aqi) AS worst_aqi
FROM (SELECT DISTINCT * EXCLUDE (pollutants_sk, weather_sk) FROM stored_pollutants_fact)
JOIN stored_location_dim USING (location_sk)
JOIN stored_date_dim USING (date_sk)
GROUP BY ROLLUP (sys_country, city, date) HAVING count(*) > 0
