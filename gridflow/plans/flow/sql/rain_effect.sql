SELECT town, band, count(*) AS strata, avg(wet) AS wet_level, avg(dry) AS dry_level, avg(wet) / avg(dry) AS ratio
FROM (
    SELECT grid_id, month, band, avg(c2) FILTER (precip > 0) AS wet, avg(c2) FILTER (precip <= 0) AS dry
    FROM active JOIN weather USING (reading_date) GROUP BY ALL
)
LEFT JOIN towns USING (grid_id)
WHERE wet IS NOT NULL AND dry IS NOT NULL GROUP BY ALL
