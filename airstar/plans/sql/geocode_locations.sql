WITH answers AS (
  SELECT city, http_status,
         CASE WHEN http_status = 200 AND try(json_type(body)) = 'ARRAY' THEN body -> '$[0]' END AS hit
  FROM geocode_responses QUALIFY row_number() OVER (PARTITION BY city ORDER BY response_id DESC) = 1
)
SELECT city, city_pos, http_status,
       CASE WHEN json_type(hit, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (hit ->> '$.lat')::DOUBLE END AS lat,
       CASE WHEN json_type(hit, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (hit ->> '$.lon')::DOUBLE END AS lon,
       lat IS NOT NULL AND lon IS NOT NULL AS located
FROM (SELECT city, min(city_pos) AS city_pos FROM city_list GROUP BY city) LEFT JOIN answers USING (city)
