SELECT record_id, grid_id, clock_time, c2, c4, c7, d1 FROM typed
