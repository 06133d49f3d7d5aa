SELECT record_id, strftime(clock_time, '%Y-%m-%d') AS date_text, strftime(clock_time, '%Y') AS year_text FROM typed
