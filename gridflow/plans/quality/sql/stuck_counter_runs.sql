SELECT grid_id, min(clock_time) AS run_start, max(clock_time) AS run_end, count(*) AS readings, c2
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY grid_id ORDER BY clock_time) AS run
    FROM (
        SELECT *, CASE WHEN c2 = lag(c2) OVER w AND clock_time <= lag(clock_time) OVER w + INTERVAL 60 MINUTE
            THEN 0 ELSE 1 END AS starts
        FROM (SELECT grid_id, clock_time, last(c2 ORDER BY record_id) AS c2 FROM located GROUP BY ALL)
        WINDOW w AS (PARTITION BY grid_id ORDER BY clock_time)
    )
)
WHERE c2 > 0 GROUP BY grid_id, run, c2 HAVING count(*) >= 6
