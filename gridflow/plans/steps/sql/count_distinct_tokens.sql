SELECT record_id, coalesce(len(list_distinct(string_split(d1, ';'))), 0) AS unique_countries FROM reading_text
