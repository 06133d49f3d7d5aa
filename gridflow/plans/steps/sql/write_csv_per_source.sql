SELECT record_id, grid_id, clock_time, c2, c4, c7, d1, regexp_replace(source_file, '\.[^.]*$', '') AS source FROM typed
