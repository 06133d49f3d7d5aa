SELECT record_id, grid_id, nome, freguesia FROM readings LEFT JOIN grid_cells ON grid_id = grelha_id
