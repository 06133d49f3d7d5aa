SELECT record_id, c2 FROM typed WHERE c2 > 0
