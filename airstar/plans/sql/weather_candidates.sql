-- with: build_weather_fact, grown_keys
SELECT * REPLACE (
  (SELECT grown FROM grown_keys WHERE dimension = 'weather' AND built = weather_sk) AS weather_sk,
  (SELECT grown FROM grown_keys WHERE dimension = 'location' AND built = location_sk) AS location_sk,
  (SELECT grown FROM grown_keys WHERE dimension = 'date' AND built = date_sk) AS date_sk,
  (SELECT grown FROM grown_keys WHERE dimension = 'date' AND built = sunrise_date_sk) AS sunrise_date_sk,
  (SELECT grown FROM grown_keys WHERE dimension = 'date' AND built = sunset_date_sk) AS sunset_date_sk
)
FROM build_weather_fact
