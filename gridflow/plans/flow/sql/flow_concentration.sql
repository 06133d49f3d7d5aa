SELECT month, cells, total_level, differences / (2 * cells * total_level) AS gini,
    list_sum(levels[:(cells + 9) // 10]) / total_level AS top_tenth_share,
    coalesce(study_level, 0) / total_level AS study_share
FROM (
    SELECT month, count(*) AS cells, sum(level) AS total_level, list(level ORDER BY level DESC) AS levels,
        sum(level) FILTER (grid_id IN (SELECT grid_id FROM study_cells)) AS study_level
    FROM monthly GROUP BY month
)
JOIN (SELECT month, sum(abs(a.level - b.level)) AS differences FROM monthly a JOIN monthly b USING (month) GROUP BY ALL)
    USING (month)
