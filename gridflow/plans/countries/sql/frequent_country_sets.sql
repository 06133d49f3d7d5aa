WITH RECURSIVE
total AS (SELECT count(DISTINCT record_id) AS lists FROM listed),
held AS (
    SELECT record_id, country AS countries, country AS last_country, 1 AS set_size
    FROM listed, total QUALIFY count(*) OVER (PARTITION BY country) * 50 >= lists
    UNION ALL
    SELECT h.record_id, countries || ';' || country, country, set_size + 1
    FROM held h JOIN listed l ON l.record_id = h.record_id AND country > last_country, total
    QUALIFY count(*) OVER (PARTITION BY countries, country) * 50 >= lists
)
SELECT countries, set_size, count(*) AS readings, count(*) / any_value(lists) AS support FROM held, total GROUP BY ALL
