SELECT file_id, file_name, header FROM headers
WHERE accepted AND header <> ['Grid_ID', 'Datetime', 'C2', 'C4', 'C7', 'D1']
