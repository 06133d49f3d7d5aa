WITH mapped AS (SELECT * FROM monthly WHERE grid_id IN (SELECT grid_id FROM outlines))
SELECT month, grid_id, level, k AS local_cells, local_level,
    CASE WHEN k < n AND different > 1 THEN k * (local_level - m) / (s * sqrt(k * (n - k) / (n - 1))) END AS z_score
FROM (
    SELECT a.month, a.grid_id, a.level, 1 + count(b.level) AS k,
        (a.level + coalesce(sum(b.level), 0)) / (1 + count(b.level)) AS local_level
    FROM mapped a
    LEFT JOIN neighbours p ON p.grid_id = a.grid_id
    LEFT JOIN mapped b ON b.grid_id = p.neighbour_id AND b.month = a.month
    GROUP BY a.month, a.grid_id, a.level
)
JOIN (
    SELECT month, count(*) AS n, avg(level) AS m, stddev_pop(level) AS s, count(DISTINCT level) AS different
    FROM mapped GROUP BY ALL
) USING (month)
