-- with: observations, readings
WITH o AS (
  SELECT city, dt, count(*) OVER (PARTITION BY city) AS observations
  FROM (SELECT DISTINCT * EXCLUDE (entry_id, ingested_at, log_order) FROM observations)
), r AS (
  SELECT city, dt, count(*) OVER (PARTITION BY city) AS readings
  FROM (SELECT DISTINCT * EXCLUDE (entry_id, ingested_at, log_order) FROM readings)
)
SELECT city, observations, readings, count(*) AS pairs,
       count(*) FILTER (date_trunc('hour', o.dt) = date_trunc('hour', r.dt)) AS same_hour_pairs
FROM o JOIN r USING (city) GROUP BY ALL
