SELECT town, c.month, count(*) AS cells, sum(c.level) AS total_level,
    count(m.level) AS month_cells, sum(c.level) FILTER (m.level IS NOT NULL) / sum(m.level) AS month_ratio,
    count(y.level) AS year_cells, sum(c.level) FILTER (y.level IS NOT NULL) / sum(y.level) AS year_ratio
FROM monthly c
LEFT JOIN towns t ON t.grid_id = c.grid_id
LEFT JOIN monthly m ON m.grid_id = c.grid_id AND m.month = c.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.grid_id = c.grid_id AND y.month = c.month - INTERVAL 12 MONTH
GROUP BY ALL
