SELECT record_id, grid_id FROM readings WHERE grid_id IN (SELECT grid_id FROM study_cells)
