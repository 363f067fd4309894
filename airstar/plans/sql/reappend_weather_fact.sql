-- with: weather_candidates
SELECT * FROM stored_weather_fact
UNION ALL
SELECT (SELECT coalesce(max(weather_fact_sk), -1) FROM stored_weather_fact)
       + row_number() OVER (ORDER BY weather_fact_sk), * EXCLUDE (weather_fact_sk)
FROM weather_candidates
