SELECT regexp_replace(source_file, '\.[^.]*$', '') AS source, * EXCLUDE (record_id, source_file, Geo_Location)
FROM enriched
WHERE record_id IN (SELECT min(record_id) FROM typed GROUP BY source_file, grid_id, date_trunc('hour', clock_time))
    AND Grid_ID IN (SELECT grid_id FROM study_cells)
