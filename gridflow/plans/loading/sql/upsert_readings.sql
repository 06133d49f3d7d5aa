SELECT grid_id, clock_time, record_id, source_file, c2, c4, c7, d1 FROM located
QUALIFY record_id = max(record_id) OVER (PARTITION BY grid_id, clock_time)
