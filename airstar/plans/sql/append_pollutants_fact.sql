-- with: build_pollutants_fact, grown_keys
WITH candidates AS (
  SELECT * REPLACE (
    (SELECT grown FROM grown_keys WHERE dimension = 'weather' AND built = weather_sk) AS weather_sk,
    (SELECT grown FROM grown_keys WHERE dimension = 'location' AND built = location_sk) AS location_sk,
    (SELECT grown FROM grown_keys WHERE dimension = 'date' AND built = date_sk) AS date_sk
  )
  FROM build_pollutants_fact
)
SELECT * FROM stored_pollutants_fact
UNION ALL
SELECT (SELECT coalesce(max(pollutants_sk), -1) FROM stored_pollutants_fact)
       + row_number() OVER (ORDER BY pollutants_sk), * EXCLUDE (pollutants_sk, content)
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (pollutants_sk))) AS content FROM candidates)
ANTI JOIN (SELECT struct_pack(*COLUMNS(* EXCLUDE (pollutants_sk))) AS held FROM stored_pollutants_fact)
  ON held IS NOT DISTINCT FROM content
