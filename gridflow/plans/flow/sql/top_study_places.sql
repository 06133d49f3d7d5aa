WITH ranked AS (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY avg(c2) DESC, place, town NULLS LAST)::INT AS rank,
        town, place, count(*) AS readings, avg(c2) AS mean_c2
    FROM active JOIN towns USING (grid_id)
    WHERE place IS NOT NULL AND grid_id IN (SELECT grid_id FROM study_cells) GROUP BY month, town, place
)
SELECT r.*, p.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.month = r.month - INTERVAL 1 MONTH AND p.place = r.place AND p.town IS NOT DISTINCT FROM r.town
WHERE r.rank <= 10
