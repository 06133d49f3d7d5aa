SELECT record_id, source_file, grid_id, clock_time FROM typed
QUALIFY record_id = min(record_id) OVER (PARTITION BY source_file, grid_id, date_trunc('hour', clock_time))
