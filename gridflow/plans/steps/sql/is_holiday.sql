SELECT record_id, clock_time::DATE AS reading_date,
    coalesce(clock_time::DATE IN (FROM holiday_dates), false) AS is_public_holiday
FROM typed
