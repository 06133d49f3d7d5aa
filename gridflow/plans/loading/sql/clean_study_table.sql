WITH checked AS (
    SELECT t.*, record_id < max(record_id) OVER (PARTITION BY t.grid_id, clock_time) AS replaced,
        list_count([t.c1, t.c2, t.c4, t.c7]) < list_count([r.c1, r.c2, r.c4, r.c7])
            OR t.c1 < 0 OR t.c2 < 0 OR t.c4 < 0 OR t.c7 < 0 OR t.c4 > t.c2 OR t.c2 > t.c1 AS has_fault
    FROM located t JOIN reading_text r USING (record_id)
    WHERE t.grid_id IN (SELECT grid_id FROM study_cells)
),
stuck AS (
    SELECT record_id
    FROM (
        SELECT *, sum(starts) OVER (PARTITION BY grid_id ORDER BY clock_time) AS run
        FROM (
            SELECT *, CASE WHEN c2 = lag(c2) OVER w AND clock_time <= lag(clock_time) OVER w + INTERVAL 60 MINUTE
                THEN 0 ELSE 1 END AS starts
            FROM checked WHERE NOT replaced
            WINDOW w AS (PARTITION BY grid_id ORDER BY clock_time)
        )
    )
    QUALIFY c2 > 0 AND count(*) OVER (PARTITION BY grid_id, run) >= 6
),
classified AS (
    SELECT *, CASE WHEN replaced THEN 'superseded' WHEN has_fault THEN 'faulty'
        WHEN record_id IN (SELECT record_id FROM stuck) THEN 'frozen'
        WHEN coalesce(c2, 0) = 0 THEN 'not_positive' ELSE 'used' END AS class
    FROM checked
)
SELECT grid_id, hour_start, count(*) AS records,
    count(*) FILTER (class = 'superseded') AS superseded, count(*) FILTER (class = 'faulty') AS faulty,
    count(*) FILTER (class = 'frozen') AS frozen, count(*) FILTER (class = 'not_positive') AS not_positive,
    count(*) FILTER (class = 'used') AS used, avg(c2) FILTER (class = 'used') AS mean_c2,
    avg(c4) FILTER (class = 'used') AS mean_c4, avg(c7) FILTER (class = 'used') AS mean_c7,
    town, place, temp, precip, isodow(reading_date) >= 6 AS is_weekend, day IS NOT NULL AS is_public_holiday
FROM classified
LEFT JOIN towns USING (grid_id) LEFT JOIN weather USING (reading_date) LEFT JOIN holiday_dates ON day = reading_date
GROUP BY grid_id, hour_start, reading_date, town, place, temp, precip, day
