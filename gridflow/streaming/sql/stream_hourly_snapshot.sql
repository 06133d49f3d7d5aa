SELECT grid_id, hour_start, record_id, clock_time, c2, c4, c7, d1
FROM located WHERE grid_id IN (SELECT grid_id FROM study_cells)
QUALIFY record_id = min(record_id) OVER (PARTITION BY grid_id, hour_start) AND c2 > 0
