SELECT record_id, clock_time::DATE AS reading_date FROM typed
