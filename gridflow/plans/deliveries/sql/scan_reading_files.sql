SELECT file_id, record_no, file_name[:-5] AS source, grid_id, clock_time, utc_time, c2, c4, c7, d1 FROM delivered
