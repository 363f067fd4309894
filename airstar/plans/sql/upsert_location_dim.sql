-- with: build_location_dim
SELECT * FROM stored_location_dim
UNION ALL
SELECT * REPLACE ((SELECT coalesce(max(location_sk), -1) FROM stored_location_dim)
                  + row_number() OVER (ORDER BY location_sk) AS location_sk)
FROM build_location_dim ANTI JOIN stored_location_dim USING (city)
