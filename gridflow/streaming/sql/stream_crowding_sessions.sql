SELECT grid_id, min(clock_time) AS first_time, max(clock_time) AS last_time, count(*) AS readings, max(c2) AS peak_c2
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY grid_id ORDER BY clock_time) AS incident
    FROM (
        SELECT grid_id, clock_time, c2,
            clock_time >= lag(clock_time) OVER (PARTITION BY grid_id ORDER BY clock_time) + INTERVAL 45 MINUTE AS starts
        FROM located WHERE c2 >= 100
    )
)
GROUP BY grid_id, incident
