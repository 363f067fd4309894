SELECT 'weather' AS feed, min(entry_id) AS entry_id, city, arg_min(ingested_at, entry_id) AS ingested_at,
       count(*) AS copies
FROM weather_log GROUP BY city, payload
UNION ALL
SELECT 'pollution', min(entry_id), city, arg_min(ingested_at, entry_id), count(*)
FROM pollution_log GROUP BY city, payload
