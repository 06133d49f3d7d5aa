SELECT d::DATE AS date, isodow(d) >= 6 AS is_weekend, d::DATE IN (FROM holiday_dates) AS is_public_holiday
FROM generate_series(DATE '2022-06-01', DATE '2023-06-30', INTERVAL 1 DAY) days(d)
