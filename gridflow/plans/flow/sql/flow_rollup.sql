SELECT CASE grouping(town, place, month) WHEN 0 THEN 'town_place_month' WHEN 2 THEN 'town_month' WHEN 3 THEN 'town'
        WHEN 6 THEN 'month' ELSE 'all' END AS level,
    town, place, month, count(*) AS readings, count(DISTINCT grid_id) AS cells, avg(c2) AS mean_c2, max(c2) AS max_c2
FROM active LEFT JOIN towns USING (grid_id)
GROUP BY GROUPING SETS ((town, place, month), (town, month), (town), (month), ()) HAVING count(*) > 0
