SELECT d::DATE AS date, count(record_id) AS readings
FROM generate_series(DATE '2022-06-01', DATE '2023-06-30', INTERVAL 1 DAY) days(d)
LEFT JOIN typed ON clock_time::DATE = d::DATE
GROUP BY ALL
