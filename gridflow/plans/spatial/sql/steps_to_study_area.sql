WITH RECURSIVE reached(grid_id, steps, nearest_study_id) USING KEY (grid_id) AS (
    SELECT grid_id, 0, grid_id FROM outlines WHERE grid_id IN (SELECT grid_id FROM study_cells)
    UNION ALL
    SELECT neighbour_id, min(steps) + 1, min(nearest_study_id)
    FROM reached JOIN neighbours USING (grid_id)
    WHERE neighbour_id NOT IN (SELECT grid_id FROM recurring.reached) GROUP BY neighbour_id
)
SELECT grid_id, steps, nearest_study_id, mean_c2
FROM outlines
LEFT JOIN reached USING (grid_id)
LEFT JOIN (SELECT grid_id, avg(c2) AS mean_c2 FROM active GROUP BY ALL) USING (grid_id)
