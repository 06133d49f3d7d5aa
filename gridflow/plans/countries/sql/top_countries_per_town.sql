SELECT town, row_number() OVER (PARTITION BY town ORDER BY points DESC, country)::INT AS rank, country, points,
    points / sum(points) OVER (PARTITION BY town) AS share,
    share / (sum(points) OVER (PARTITION BY country) / sum(points) OVER ()) AS quotient
FROM (
    SELECT town, country, sum(11 - position)::BIGINT AS points
    FROM listed LEFT JOIN towns USING (grid_id) WHERE position <= 10 GROUP BY ALL
)
QUALIFY rank <= 5
