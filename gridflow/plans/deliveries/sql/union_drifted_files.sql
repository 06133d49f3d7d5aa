SELECT file_id, record_no, grid_id, datetime, c1, c2, c4, c7, d1,
    list_filter(header, lambda name, i: list_position(header, name) = i
        AND name NOT IN ('Grid_ID', 'Datetime', 'C1', 'C2', 'C4', 'C7', 'D1')) AS other_names,
    list_transform(other_names, lambda name: filled[list_position(header, name)]) AS other_values
FROM file_records WHERE is_csv AND list_contains(header, 'Datetime')
