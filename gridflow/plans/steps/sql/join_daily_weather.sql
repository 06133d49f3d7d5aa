SELECT record_id, clock_time, temp, precip FROM typed LEFT JOIN weather_days ON clock_time::DATE = datetime::DATE
