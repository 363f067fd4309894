-- with: geocode_locations, last_responses
SELECT feed, city, run_at, city_pos, received_at AS ingested_at, body AS payload_json
FROM geocode_locations JOIN last_responses r USING (lat, lon)
WHERE r.http_status = 200 AND try(json_type(body)) = 'OBJECT'
QUALIFY count(*) OVER (PARTITION BY city, run_at) = 2
