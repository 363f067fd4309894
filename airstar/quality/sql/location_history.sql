-- with: observations
WITH entries AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY dt, entry_id) AS position,
         row_number() OVER (PARTITION BY city, coord_lon, coord_lat, timezone ORDER BY dt, entry_id) AS among_equals
  FROM (SELECT DISTINCT entry_id, city, dt, coord_lon, coord_lat, timezone FROM observations)
  WHERE COLUMNS(*) IS NOT NULL
), runs AS (
  SELECT city, coord_lon, coord_lat, timezone, min(position) AS start, min(dt) AS valid_from, count(*) AS entries
  FROM entries GROUP BY city, coord_lon, coord_lat, timezone, position - among_equals
)
SELECT city, row_number() OVER in_order AS version_no, r.coord_lon, r.coord_lat, r.timezone,
       valid_from, lead(valid_from) OVER in_order AS valid_to, entries,
       CASE WHEN location_sk IS NOT NULL THEN
         coalesce(r.coord_lon = s.coord_lon AND r.coord_lat = s.coord_lat AND r.timezone = s.timezone, false)
       END AS matches_stored
FROM runs r
LEFT JOIN (
  FROM stored_location_dim QUALIFY row_number() OVER (PARTITION BY city ORDER BY location_sk) = 1
) s USING (city)
WINDOW in_order AS (PARTITION BY city ORDER BY start)
