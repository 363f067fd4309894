-- with: observations, readings
SELECT 'weather' AS feed, entry_id, city, ingested_at, dt FROM observations
UNION SELECT 'pollution', entry_id, city, ingested_at, dt FROM readings
