SELECT h.grid_id, h.hour_start, h.level, p.level AS previous_level, h.level / p.level AS ratio
FROM hourly h JOIN hourly p ON p.grid_id = h.grid_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
WHERE h.level >= 50 AND h.level >= 2 * p.level
