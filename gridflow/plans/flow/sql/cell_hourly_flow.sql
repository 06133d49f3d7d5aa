SELECT grid_id, hour_start, count(*) AS readings, avg(c2) AS mean_c2, max(c2) AS max_c2,
    last(c2 ORDER BY clock_time, record_id) AS last_c2, avg(c4) FILTER (c4 >= 0) AS mean_c4,
    sum(c7) FILTER (c7 >= 0) AS entries
FROM active GROUP BY ALL
