SELECT file_id, record_no, file_name, grid_id, clock_time, c2, c4, c7, d1
FROM delivered
WHERE file_id IN (SELECT max(file_id) FROM headers WHERE accepted GROUP BY file_name)
    AND grid_id IN (SELECT grid_id FROM study_cells)
QUALIFY row_number() OVER (PARTITION BY file_id, grid_id, date_trunc('hour', clock_time) ORDER BY record_no) = 1
    AND c2 > 0
