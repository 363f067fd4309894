-- with: checked_records, staged_pollutants
WITH members AS (
  SELECT batch_id, target_table, integers[1] AS sk, nullif(fields[2], '') AS city, times[2] AS date_time
  FROM checked_records WHERE len(fields) = length(layout)
  QUALIFY row_number() OVER (PARTITION BY batch_id, target_table, sk ORDER BY file_id, line_no) = 1
)
SELECT l.city, d.date_time, COLUMNS('^pollution_'), count(*) AS fact_rows, min(f.batch_id) AS first_batch_id
FROM staged_pollutants f
JOIN members l ON l.target_table = 'location_dim' AND l.batch_id = f.batch_id AND l.sk = location_sk
JOIN members d ON d.target_table = 'date_dim' AND d.batch_id = f.batch_id AND d.sk = date_sk
WHERE width = 13 AND l.city IS NOT NULL AND d.date_time IS NOT NULL
GROUP BY ALL
