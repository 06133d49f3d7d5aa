SELECT record_id, clock_time FROM typed
