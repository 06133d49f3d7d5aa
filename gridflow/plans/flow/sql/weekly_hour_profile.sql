WITH placed AS (
    SELECT town, hour(clock_time) AS h, isodow(clock_time) AS d, c2 FROM active LEFT JOIN towns USING (grid_id)
)
SELECT slots.town, slots.h::INT AS hour_of_day, count(c2) AS readings,
    avg(c2) FILTER (d = 1) AS mon, avg(c2) FILTER (d = 2) AS tue, avg(c2) FILTER (d = 3) AS wed,
    avg(c2) FILTER (d = 4) AS thu, avg(c2) FILTER (d = 5) AS fri, avg(c2) FILTER (d = 6) AS sat,
    avg(c2) FILTER (d = 7) AS sun
FROM (SELECT town, unnest(range(24)) AS h FROM (SELECT DISTINCT town FROM placed)) slots
LEFT JOIN placed ON slots.town IS NOT DISTINCT FROM placed.town AND slots.h = placed.h
GROUP BY ALL
