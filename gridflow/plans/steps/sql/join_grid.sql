SELECT record_id, grid_id, nome, freguesia, wkt FROM readings LEFT JOIN grid_cells ON grid_id = grelha_id
