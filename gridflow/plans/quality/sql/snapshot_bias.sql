SELECT grid_id, count(*) AS active_hours, count(*) FILTER (opening IS NULL OR opening <= 0) AS lost_hours,
    avg(opening) FILTER (opening > 0) AS mean_first, avg(level) FILTER (opening > 0) AS mean_level,
    avg(abs(opening - level)) FILTER (opening > 0) AS mean_abs_error
FROM (
    SELECT source_file, grid_id, hour_start, first(c2 ORDER BY record_id) AS opening, avg(c2) FILTER (c2 > 0) AS level
    FROM located GROUP BY ALL
)
WHERE level IS NOT NULL GROUP BY ALL
