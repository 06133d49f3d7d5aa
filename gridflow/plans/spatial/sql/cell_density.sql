SELECT grid_id, abs(doubled) / 2 AS area_m2, moment_x / nullif(3 * doubled, 0) AS centre_x,
    moment_y / nullif(3 * doubled, 0) AS centre_y, mean_c2, mean_c2 * 1000000 / nullif(area_m2, 0) AS per_km2
FROM towns
LEFT JOIN (
    SELECT grid_id, sum(x1 * y2 - x2 * y1) AS doubled, sum((x1 + x2)::HUGEINT * (x1 * y2 - x2 * y1)) AS moment_x,
        sum((y1 + y2)::HUGEINT * (x1 * y2 - x2 * y1)) AS moment_y
    FROM (
        SELECT grid_id, unnest(xs[:-2]) AS x1, unnest(ys[:-2]) AS y1, unnest(xs[2:]) AS x2, unnest(ys[2:]) AS y2
        FROM outlines
    )
    GROUP BY ALL
) USING (grid_id)
LEFT JOIN (SELECT grid_id, avg(c2) AS mean_c2 FROM active GROUP BY ALL) USING (grid_id)
