SELECT grid_id, episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*) AS hours,
    first(hour_start ORDER BY level DESC, hour_start) AS peak_start, max(level) AS peak_level
FROM (
    SELECT *, max(hour_start) FILTER (starts) OVER (PARTITION BY grid_id ORDER BY hour_start) AS episode_start
    FROM (
        SELECT *, lag(hour_start) OVER (PARTITION BY grid_id ORDER BY hour_start)
            IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS starts
        FROM hourly WHERE level >= 100
    )
)
GROUP BY ALL HAVING count(*) >= 2
