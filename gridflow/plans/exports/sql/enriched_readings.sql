SELECT * EXCLUDE (record_id, source_file) FROM enriched
