-- with: weather_candidates
SELECT * FROM stored_weather_fact
UNION ALL
SELECT (SELECT coalesce(max(weather_fact_sk), -1) FROM stored_weather_fact)
       + row_number() OVER (ORDER BY weather_fact_sk), * EXCLUDE (weather_fact_sk, content)
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (weather_fact_sk))) AS content FROM weather_candidates)
ANTI JOIN (SELECT struct_pack(*COLUMNS(* EXCLUDE (weather_fact_sk))) AS held FROM stored_weather_fact)
  ON held IS NOT DISTINCT FROM content
