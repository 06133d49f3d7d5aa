SELECT grid_id, count(*) AS readings, max(clock_time) AS last_time,
    last(c2 ORDER BY clock_time, record_id) AS last_c2, last(d1 ORDER BY clock_time, record_id) AS last_d1,
    max(c2) AS peak_c2, first(clock_time ORDER BY c2 DESC, clock_time) AS peak_time
FROM located WHERE c2 >= 0 GROUP BY ALL
