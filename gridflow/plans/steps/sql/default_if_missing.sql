SELECT record_id, coalesce(d1, '') AS d1 FROM reading_text
