SELECT town, reading_date, cells, roaming_terminals, entries, temp, precip, isodow(reading_date) >= 6 AS is_weekend,
    reading_date IN (FROM holiday_dates) AS is_public_holiday
FROM (
    SELECT town, reading_date, count(*) AS cells, sum(level) AS roaming_terminals, sum(entries) AS entries
    FROM (SELECT grid_id, reading_date, avg(c2) AS level, sum(c7) FILTER (c7 >= 0) AS entries FROM active GROUP BY ALL)
    LEFT JOIN towns USING (grid_id) GROUP BY ALL
)
LEFT JOIN weather USING (reading_date)
