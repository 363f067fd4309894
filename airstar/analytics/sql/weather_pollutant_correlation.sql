-- with: paired_hours
SELECT city, factor, pollutant, count(*) AS paired_hours,
       CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT level) > 1 THEN corr(amount, level) END AS correlation
FROM paired_hours
UNPIVOT (level FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
UNPIVOT (amount FOR factor IN (temp, humidity, pressure))
GROUP BY ALL HAVING count(*) >= 24
