-- with: paired_hours
SELECT weather_id, count(*) AS city_hours, count(DISTINCT city) AS cities, avg(pm2_5) AS mean_pm2_5, avg(o3) AS mean_o3,
       count(*) FILTER (aqi IN (4, 5)) / nullif(count(*) FILTER (aqi BETWEEN 1 AND 5), 0) AS poor_share
FROM paired_hours WHERE weather_id IS NOT NULL GROUP BY weather_id
