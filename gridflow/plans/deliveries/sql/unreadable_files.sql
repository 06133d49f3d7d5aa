SELECT file_id, file_name, 'The file has no header.' AS error FROM headers WHERE is_csv AND header IS NULL
