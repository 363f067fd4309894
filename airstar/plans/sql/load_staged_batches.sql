-- with: checked_records
WITH files AS (
  SELECT file_id, batch_id, target_table, count(is_good) AS record_count, count(*) FILTER (NOT is_good) AS bad_records
  FROM staged_files LEFT JOIN checked_records USING (file_id, batch_id, target_table) GROUP BY ALL
), batches AS (
  SELECT batch_id, count(*) = 5 AND count(DISTINCT target_table) = 5 AND sum(bad_records) = 0 AS batch_loaded
  FROM files GROUP BY batch_id
)
SELECT *, if(batch_loaded, record_count, 0) AS loaded_rows FROM files JOIN batches USING (batch_id)
