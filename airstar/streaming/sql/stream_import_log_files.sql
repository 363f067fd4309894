-- with: import_keyed_logs
SELECT feed, city, ingested_at, file_id, observed_at FROM import_keyed_logs WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, city, ingested_at ORDER BY file_id, city_pos, seq) = 1
