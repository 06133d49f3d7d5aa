SELECT record_id, regexp_replace(source_file, '\.[^.]*$', '') AS source FROM readings
