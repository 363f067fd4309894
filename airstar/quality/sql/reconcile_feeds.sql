-- with: feed_entries
SELECT city, ingest_hour::DATE AS ingest_date,
       sum(weather)::BIGINT AS weather_entries, sum(pollution)::BIGINT AS pollution_entries,
       count(*) FILTER (weather > 0 AND pollution > 0) AS both_hours,
       count(*) FILTER (pollution = 0) AS weather_only_hours, count(*) FILTER (weather = 0) AS pollution_only_hours,
       city IN (SELECT city FROM weather_log INTERSECT SELECT city FROM pollution_log) AS in_star
FROM (
  SELECT city, date_trunc('hour', ingested_at) AS ingest_hour,
         count(*) FILTER (feed = 'weather') AS weather, count(*) FILTER (feed = 'pollution') AS pollution
  FROM feed_entries GROUP BY ALL
)
GROUP BY city, ingest_date
