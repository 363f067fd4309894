WITH good AS (
  FROM feed_responses WHERE http_status = 200 AND try(json_type(body)) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY run_at, lat, lon, feed ORDER BY response_id) = 1
)
SELECT run_at, lat, lon, w.response_id AS weather_response_id, p.response_id AS pollution_response_id,
       w.body AS weather_body, p.body AS pollution_body, greatest(w.received_at, p.received_at) AS landed_at
FROM good w JOIN good p USING (run_at, lat, lon) WHERE w.feed = 'weather' AND p.feed = 'pollution'
