WITH centres AS (
    SELECT grid_id, (list_min(xs) + list_max(xs)) / 2 AS x, (list_min(ys) + list_max(ys)) / 2 AS y FROM outlines
)
SELECT s.grid_id, month, count(*) AS cells, sum(level) AS total_level,
    coalesce(sum(level) FILTER (c.grid_id = s.grid_id), 0) / sum(level) AS own_share
FROM centres s
JOIN centres c ON (s.x - c.x) ** 2 + (s.y - c.y) ** 2 <= 250000
JOIN monthly m ON m.grid_id = c.grid_id
WHERE s.grid_id IN (SELECT grid_id FROM study_cells) GROUP BY ALL
