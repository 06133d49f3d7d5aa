SELECT *, week_level / prior_level AS trend
FROM (
    SELECT a.grid_id, a.reading_date, a.level, count(*) FILTER (b.reading_date > a.reading_date - 7) AS week_days,
        avg(b.level) FILTER (b.reading_date > a.reading_date - 7) AS week_level,
        avg(b.level) FILTER (b.reading_date <= a.reading_date - 7) AS prior_level
    FROM daily a JOIN daily b ON a.grid_id = b.grid_id AND a.reading_date - b.reading_date BETWEEN 0 AND 13
    GROUP BY ALL
)
