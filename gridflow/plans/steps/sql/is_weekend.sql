SELECT record_id, isodow(clock_time) >= 6 AS is_weekend FROM typed
