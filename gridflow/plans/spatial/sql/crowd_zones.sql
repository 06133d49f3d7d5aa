WITH RECURSIVE
busy AS (SELECT month, grid_id, level FROM monthly WHERE level >= 100 AND grid_id IN (SELECT grid_id FROM outlines)),
linked AS (
    SELECT month, grid_id, grid_id AS member FROM busy
    UNION
    SELECT l.month, l.grid_id, neighbour_id
    FROM linked l JOIN neighbours n ON n.grid_id = member JOIN busy b ON b.month = l.month AND b.grid_id = neighbour_id
)
SELECT b.month, b.grid_id, b.level, min(member) AS zone_id, count(*) AS zone_cells, sum(m.level) AS zone_level
FROM busy b
JOIN linked l ON l.month = b.month AND l.grid_id = b.grid_id
JOIN busy m ON m.month = b.month AND m.grid_id = member
GROUP BY ALL
