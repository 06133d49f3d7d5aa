WITH leaders AS (
    SELECT grid_id, month, country FROM listed WHERE position = 1 GROUP BY grid_id, month, country
    QUALIFY row_number() OVER (PARTITION BY grid_id, month ORDER BY count(*) DESC, country) = 1
),
changes AS (
    SELECT * FROM leaders QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY grid_id ORDER BY month)
)
SELECT c.grid_id, c.month AS valid_from, lead(c.month) OVER (PARTITION BY c.grid_id ORDER BY c.month) AS valid_to,
    c.country, count(*) AS months
FROM leaders l ASOF JOIN changes c ON l.grid_id = c.grid_id AND l.month >= c.month
GROUP BY c.grid_id, c.month, c.country
