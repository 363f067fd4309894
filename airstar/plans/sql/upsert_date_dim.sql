-- with: build_date_dim
SELECT * FROM stored_date_dim
UNION ALL
SELECT * REPLACE ((SELECT coalesce(max(date_sk), -1) FROM stored_date_dim)
                  + row_number() OVER (ORDER BY date_sk) AS date_sk)
FROM build_date_dim ANTI JOIN stored_date_dim USING (date_time)
