SELECT record_id, grid_id, clock_time, c2, w.reading_date AS weather_date,
    (a.reading_date - w.reading_date)::INT AS age_days, temp, precip
FROM active a
LEFT JOIN (FROM weather WHERE temp IS NOT NULL AND precip IS NOT NULL) w
    ON a.reading_date BETWEEN w.reading_date AND w.reading_date + 3
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY w.reading_date DESC) = 1
