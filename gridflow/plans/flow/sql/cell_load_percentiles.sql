SELECT grid_id, band, n AS readings, loads[(50 * n + 99) // 100] AS p50, loads[(90 * n + 99) // 100] AS p90,
    loads[(99 * n + 99) // 100] AS p99, loads[n] AS max_c2
FROM (SELECT grid_id, band, count(*) AS n, list(c2 ORDER BY c2) AS loads FROM active GROUP BY ALL)
