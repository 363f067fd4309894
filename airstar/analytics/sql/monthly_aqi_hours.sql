-- with: hourly_readings
SELECT city, year(dt)::INT AS year, month(dt)::INT AS month,
       count(*) FILTER (aqi = 1) AS aqi_1, count(*) FILTER (aqi = 2) AS aqi_2, count(*) FILTER (aqi = 3) AS aqi_3,
       count(*) FILTER (aqi = 4) AS aqi_4, count(*) FILTER (aqi = 5) AS aqi_5,
       count(*) FILTER (aqi IS NULL OR aqi NOT BETWEEN 1 AND 5) AS aqi_unknown
FROM hourly_readings GROUP BY ALL
