SELECT * FROM (
    SELECT 'grid_cells' AS table_name, grelha_id::VARCHAR AS key_text, unnest([
        if(count(*) > 1, 'repeated', NULL),
        if(greatest(count(DISTINCT nome), count(DISTINCT freguesia), count(DISTINCT wkt)) > 1, 'conflicting', NULL),
        if(count(freguesia) = 0, 'no_town', NULL),
        if(count(xs) = 0, 'no_outline', NULL)]) AS issue, count(*) AS table_rows
    FROM grid_cells LEFT JOIN outlines ON grid_id = grelha_id GROUP BY grelha_id
    UNION ALL
    SELECT 'grid_cells', lower(trim(freguesia, ' ')), 'town_spelled_differently', count(*)
    FROM grid_cells GROUP BY 2 HAVING count(DISTINCT freguesia) > 1
    UNION ALL
    SELECT 'study_cells', grid_id::VARCHAR, unnest([
        if(count(*) > 1, 'repeated', NULL),
        if(grid_id IN (SELECT grelha_id FROM grid_cells), NULL, 'not_in_grid')]), count(*)
    FROM study_cells GROUP BY grid_id
    UNION ALL
    SELECT 'weather_days', d.datetime::DATE::VARCHAR, unnest([
        if(count(*) > 1, 'repeated', NULL),
        if(count(DISTINCT d.temp) > 1 OR count(DISTINCT d.precip) > 1, 'conflicting', NULL),
        if(count(w.temp + w.precip) = 0, 'incomplete', NULL)]), count(*)
    FROM weather_days d LEFT JOIN weather w ON reading_date = d.datetime::DATE GROUP BY 2
    UNION ALL
    SELECT 'holidays', holiday_date, unnest([
        if(count(*) > 1, 'repeated', NULL),
        if(holiday_date IN (SELECT day::VARCHAR FROM holiday_dates), NULL, 'ignored')]), count(*)
    FROM holidays GROUP BY holiday_date
)
WHERE issue IS NOT NULL
