SELECT 'https://feeds.invalid/geo/1.0/direct?q='
       || replace(replace(replace(url_encode(city), '%20', '+'), '%2A', '*'), '~', '%7E') AS url,
       'geocode' AS endpoint
FROM city_list
UNION
SELECT printf('https://feeds.invalid%s?lat=%.7f&lon=%.7f', path, lat, lon), endpoint
FROM (
  SELECT lat, lon, unnest(['weather', 'pollution']) AS endpoint,
         unnest(['/data/2.5/weather', '/data/2.5/air_pollution']) AS path
  FROM feed_responses WHERE lat IS NOT NULL AND lon IS NOT NULL
)
