SELECT grid_id, hour_start, level, false AS filled FROM hourly
UNION ALL
SELECT a.grid_id, a.hour_start + to_hours(step),
    a.level + (b.level - a.level) * step / date_diff('hour', a.hour_start, b.hour_start), true
FROM hourly a ASOF JOIN hourly b ON a.grid_id = b.grid_id AND a.hour_start < b.hour_start, range(1, 4) steps(step)
WHERE date_diff('hour', a.hour_start, b.hour_start) BETWEEN step + 1 AND 4
