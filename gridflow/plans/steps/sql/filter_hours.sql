SELECT record_id, clock_time FROM typed WHERE hour(clock_time) >= 9
