SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
    SELECT grid_id, lag(clock_time) OVER (PARTITION BY grid_id ORDER BY clock_time) AS gap_start, clock_time AS gap_end
    FROM located
)
WHERE gap_end > gap_start + INTERVAL 72 HOUR
