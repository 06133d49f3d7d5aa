SELECT town, month, grid_id IN (SELECT grid_id FROM study_cells) AS in_study, count(*) AS readings,
    sum(c2) FILTER (c1 >= c2) / sum(c1) FILTER (c1 >= c2) AS roaming_share,
    sum(c4) FILTER (c4 BETWEEN 0 AND c2) / sum(c2) FILTER (c4 BETWEEN 0 AND c2) AS stay_share,
    sum(c7) FILTER (c7 >= 0) / sum(c2) FILTER (c7 >= 0) AS entry_ratio
FROM active LEFT JOIN towns USING (grid_id) GROUP BY 1, 2, 3
