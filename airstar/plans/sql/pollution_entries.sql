SELECT *, [city_pos, entry_id] AS log_order FROM pollution_log
