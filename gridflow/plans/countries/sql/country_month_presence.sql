SELECT month, country, count(*) AS readings, count(DISTINCT grid_id) AS cells,
    count(*) FILTER (position = 1) AS first_places, avg(position) AS mean_position, count(*) / any_value(lists) AS share
FROM listed JOIN (SELECT month, count(DISTINCT record_id) AS lists FROM listed GROUP BY ALL) USING (month)
GROUP BY ALL
