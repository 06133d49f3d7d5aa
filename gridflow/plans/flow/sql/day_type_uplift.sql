WITH kinds AS (
    SELECT grid_id, CASE WHEN reading_date IN (FROM holiday_dates) THEN 'holiday'
        WHEN isodow(reading_date) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type,
        count(*) AS days, avg(level) AS mean_level
    FROM daily GROUP BY 1, 2
)
SELECT k.*, k.mean_level / w.mean_level AS uplift
FROM kinds k LEFT JOIN kinds w ON k.grid_id = w.grid_id AND w.day_type = 'workday'
