SELECT dimension, key_text, CASE WHEN matches = 0 THEN 'unmatched' ELSE 'repeated' END AS problem, matches, readings
FROM (
    SELECT 'grid' AS dimension, grid_id::VARCHAR AS key_text, readings,
        (SELECT count(*) FROM grid_cells WHERE grelha_id = grid_id) AS matches
    FROM (SELECT grid_id, count(*) AS readings FROM typed WHERE c2 > 0 GROUP BY ALL)
    UNION ALL
    SELECT 'weather', day::VARCHAR, readings, (SELECT count(*) FROM weather_days WHERE datetime::DATE = day)
    FROM (SELECT clock_time::DATE AS day, count(*) AS readings FROM typed WHERE c2 > 0 GROUP BY ALL)
)
WHERE matches <> 1
