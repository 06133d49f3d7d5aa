SELECT record_id,
    CASE WHEN hour(clock_time) BETWEEN 9 AND 12 THEN 4 WHEN hour(clock_time) BETWEEN 13 AND 17 THEN 5 ELSE 6 END
        AS band_hours
FROM typed
