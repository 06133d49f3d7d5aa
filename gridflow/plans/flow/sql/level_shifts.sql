WITH cuts AS (
    SELECT grid_id, len(levels) AS days, dates[earlier + 1] AS shift_date,
        list_avg(levels[:earlier]) AS level_before, list_avg(levels[earlier + 1:]) AS level_after,
        earlier * list_var_pop(levels[:earlier]) + (days - earlier) * list_var_pop(levels[earlier + 1:]) AS cost
    FROM (
        SELECT *, unnest(generate_series(14, len(levels) - 14)) AS earlier
        FROM (
            SELECT grid_id, list(level ORDER BY reading_date) AS levels,
                list(reading_date ORDER BY reading_date) AS dates
            FROM daily GROUP BY ALL
        )
    )
    QUALIFY cost <= 1.000000001 * min(cost) OVER (PARTITION BY grid_id) + 0.000001
)
SELECT * EXCLUDE (cost) FROM cuts QUALIFY shift_date = min(shift_date) OVER (PARTITION BY grid_id)
