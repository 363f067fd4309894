-- with: import_keyed_logs
SELECT *, NULL::BIGINT AS entry_id, [file_id, city_pos, seq] AS log_order FROM import_keyed_logs
