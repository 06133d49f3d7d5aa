SELECT grid_id, hour_start::DATE AS reading_date, count(*) AS hours,
    first(hour(hour_start) ORDER BY level DESC, hour_start)::INT AS peak_hour, max(level) AS peak_level,
    max(level) / avg(level) AS peak_ratio
FROM hourly GROUP BY ALL
