-- with: observations
WITH RECURSIVE cities AS (
  SELECT city, radians(coord_lat) AS lat, radians(coord_lon) AS lon
  FROM observations WHERE coord_lat IS NOT NULL AND coord_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY log_order) = 1
), near AS (
  SELECT a.city, b.city AS other FROM cities a JOIN cities b
  ON 2 * 6371 * asin(least(1, sqrt(
       pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 25
), linked AS (
  SELECT city, other FROM near
  UNION SELECT linked.city, near.other FROM linked JOIN near ON near.city = linked.other
)
SELECT city, min(other) AS airshed, count(*) AS airshed_cities,
       (SELECT count(*) - 1 FROM near WHERE near.city = linked.city) AS neighbours
FROM linked GROUP BY city
