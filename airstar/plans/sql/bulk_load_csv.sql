-- with: staged_pollutants
SELECT * EXCLUDE (batch_id, is_good, width) FROM staged_pollutants
QUALIFY bool_and(is_good) OVER (PARTITION BY file_id)
