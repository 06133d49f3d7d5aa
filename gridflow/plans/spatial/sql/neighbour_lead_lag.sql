SELECT a.grid_id, neighbour_id, lag_hours, count(*) AS hours,
    CASE WHEN count(DISTINCT a.level) > 1 AND count(DISTINCT b.level) > 1 THEN corr(a.level, b.level) END AS correlation
FROM (SELECT *, unnest([0, 1, 2]) AS lag_hours FROM hourly JOIN neighbours USING (grid_id)) a
JOIN hourly b ON b.grid_id = neighbour_id AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY ALL HAVING count(*) >= 5
