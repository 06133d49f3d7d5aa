SELECT * EXCLUDE (source_file) FROM enriched
