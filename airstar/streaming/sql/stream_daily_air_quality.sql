-- with: readings
SELECT city, dt::DATE AS date, count(*) AS entries, avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5,
       max(pm2_5) FILTER (pm2_5 >= 0) AS max_pm2_5, max(aqi) AS worst_aqi
FROM (SELECT DISTINCT * FROM readings WHERE dt IS NOT NULL) GROUP BY ALL
