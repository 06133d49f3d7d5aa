SELECT file_id, record_no, grid_id FROM typed_records WHERE list_contains(header, 'Grid_ID')
