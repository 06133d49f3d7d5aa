SELECT record_id, t.c2, r.c2 IS NOT NULL AND t.c2 IS NULL AS rejected FROM typed t JOIN reading_text r USING (record_id)
