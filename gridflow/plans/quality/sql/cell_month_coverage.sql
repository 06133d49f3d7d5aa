SELECT grid_id, month, grid_id IN (SELECT grelha_id FROM grid_cells) AS in_grid,
    grid_id IN (SELECT grid_id FROM study_cells) AS in_study, days_reported, hours_reported,
    hours_reported / (24 * day(last_day(month))) AS coverage
FROM (
    SELECT grid_id, month, count(DISTINCT reading_date) AS days_reported, count(DISTINCT hour_start) AS hours_reported
    FROM (
        SELECT grid_id, unnest(generate_series(DATE '2022-06-01', DATE '2023-06-01', INTERVAL 1 MONTH))::DATE AS month
        FROM (SELECT grid_id FROM study_cells UNION SELECT grelha_id FROM grid_cells)
    )
    LEFT JOIN located USING (grid_id, month) GROUP BY ALL
)
