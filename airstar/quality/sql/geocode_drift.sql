WITH hits AS MATERIALIZED (
  SELECT city, response_id, CASE WHEN try(json_type(body)) = 'ARRAY' THEN body -> '$[0]' END AS hit
  FROM geocode_responses WHERE http_status = 200
), located AS (
  SELECT city, response_id, (hit ->> '$.lat')::DOUBLE AS lat, (hit ->> '$.lon')::DOUBLE AS lon
  FROM hits
  WHERE json_type(hit, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(hit, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT city, first_lat, first_lon, count(*) AS answers, count(DISTINCT (lat, lon)) AS places,
       max(2 * 6371 * asin(sqrt(
         pow(sin(radians(lat - first_lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(first_lat)) * pow(sin(radians(lon - first_lon) / 2), 2)))) AS max_shift_km
FROM located
JOIN (
  SELECT city, arg_min(lat, response_id) AS first_lat, arg_min(lon, response_id) AS first_lon FROM located GROUP BY city
) USING (city)
GROUP BY ALL HAVING places > 1
