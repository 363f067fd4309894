-- For each key of a newly built dimension, the member's lowest key in the grown stored dimension.
-- with: upsert_date_dim, upsert_weather_dim, upsert_location_dim
SELECT 'date' AS dimension, b.date_sk AS built, g.date_sk AS grown
FROM build_date_dim b JOIN upsert_date_dim g USING (date_time)
UNION ALL
SELECT 'weather', b.weather_sk, min(g.weather_sk)
FROM build_weather_dim b JOIN upsert_weather_dim g ON g.weather_id IS NOT DISTINCT FROM b.weather_id GROUP BY ALL
UNION ALL
SELECT 'location', b.location_sk, min(g.location_sk)
FROM build_location_dim b JOIN upsert_location_dim g USING (city) GROUP BY ALL
