WITH totals AS (SELECT country, count(*) AS readings FROM listed GROUP BY ALL)
SELECT p.*, a.readings AS readings_a, b.readings AS readings_b,
    together * (SELECT count(DISTINCT record_id) FROM listed) / (a.readings * b.readings) AS lift
FROM (
    SELECT a.country AS country_a, b.country AS country_b, count(*) AS together
    FROM listed a JOIN listed b USING (record_id) WHERE a.country < b.country GROUP BY ALL
) p
JOIN totals a ON a.country = country_a JOIN totals b ON b.country = country_b
