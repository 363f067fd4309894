-- with: readings
SELECT DISTINCT entry_id, city, dt AS pollution_dt, date_sk,
       (SELECT min(location_sk) FROM stored_location_dim l WHERE l.city = r.city) AS location_sk
FROM readings r JOIN stored_date_dim ON date_time = date_trunc('hour', dt)
