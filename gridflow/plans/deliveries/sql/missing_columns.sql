SELECT file_id, file_name, missing_columns FROM headers WHERE is_csv AND len(missing_columns) > 0
