SELECT *, count(*) OVER (PARTITION BY run_at, lat, lon) AS responses
FROM feed_responses WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_at, lat, lon, feed ORDER BY response_id DESC) = 1
