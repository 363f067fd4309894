-- with: extract_polls
SELECT *, [city_pos, entry_id] AS log_order
FROM (
  SELECT *, row_number() OVER (ORDER BY run_at) + coalesce(
    greatest((SELECT max(entry_id) FROM weather_log), (SELECT max(entry_id) FROM pollution_log)), 0) AS entry_id
  FROM extract_polls
)
