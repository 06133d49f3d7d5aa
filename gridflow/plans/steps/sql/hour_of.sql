SELECT record_id, hour(clock_time)::INT AS hour_of_day FROM typed
