-- with: observations, readings
WITH amounts AS (
  SELECT 'weather' AS feed, city, replace(measure, 'main_', '') AS measure, amount
  FROM (SELECT DISTINCT entry_id, city, COLUMNS('^main_|^visibility')::DOUBLE FROM observations)
  UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('^main_|^visibility')))
  UNION ALL
  SELECT 'pollution', city, measure, amount
  FROM (SELECT DISTINCT * FROM readings)
  UNPIVOT INCLUDE NULLS (amount FOR measure IN (aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3))
)
SELECT feed, city, measure, count(*) AS entries, count(*) - count(amount) AS missing,
       count(*) FILTER (absurd) AS impossible,
       min(amount) FILTER (NOT absurd) AS lowest, max(amount) FILTER (NOT absurd) AS highest
FROM (
  SELECT *, amount < 0 OR measure = 'humidity' AND amount > 100 OR measure = 'aqi' AND amount NOT BETWEEN 1 AND 5
            AS absurd
  FROM amounts
)
GROUP BY ALL
