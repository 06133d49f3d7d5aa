SELECT town, hour_start - to_hours(back) AS window_start, count(*) AS readings, avg(c2) AS mean_c2, max(c2) AS max_c2,
    sum(c7) FILTER (c7 >= 0) AS entries
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM active) LEFT JOIN towns USING (grid_id) GROUP BY ALL
