SELECT record_id, grid_id, clock_time, c2, c4, c7,
    c2 / divisor AS average_c2, c4 / divisor AS average_c4, c7 / divisor AS average_c7
FROM (
    SELECT *, CASE WHEN hour(clock_time) BETWEEN 9 AND 12 THEN 4 WHEN hour(clock_time) BETWEEN 13 AND 17 THEN 5
        ELSE 6 END AS divisor
    FROM typed
)
