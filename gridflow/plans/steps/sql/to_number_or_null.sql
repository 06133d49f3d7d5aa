SELECT record_id, c2, c4, c7 FROM typed
