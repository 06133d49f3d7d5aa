SELECT means.*, coalesce(countries, 0) AS countries
FROM (
    SELECT grid_id, reading_date, band, count(*) AS readings, avg(c2) AS mean_c2,
        avg(c4) FILTER (c4 >= 0) AS mean_c4, avg(c7) FILTER (c7 >= 0) AS mean_c7
    FROM active GROUP BY ALL
) means
LEFT JOIN (SELECT grid_id, reading_date, band, count(DISTINCT country) AS countries FROM listed GROUP BY ALL)
    USING (grid_id, reading_date, band)
