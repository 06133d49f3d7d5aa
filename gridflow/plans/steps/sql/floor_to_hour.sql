SELECT record_id, date_trunc('hour', clock_time) AS hour_start FROM typed
