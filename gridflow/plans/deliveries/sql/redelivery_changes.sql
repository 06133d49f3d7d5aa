WITH renewals AS (
    SELECT file_id, file_name, lag(file_id) OVER (PARTITION BY file_name ORDER BY file_id) AS previous_file_id
    FROM headers WHERE accepted QUALIFY previous_file_id IS NOT NULL
),
keyed AS (
    SELECT file_id, grid_id, clock_time, {'c2': c2, 'c4': c4, 'c7': c7, 'd1': d1} AS content
    FROM delivered WHERE grid_id IS NOT NULL AND clock_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, grid_id, clock_time ORDER BY record_no DESC) = 1
),
compared AS (
    SELECT file_id, CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed'
        WHEN n.content IS DISTINCT FROM o.content THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM keyed n
    FULL JOIN (
        SELECT r.file_id, grid_id, clock_time, content FROM renewals r JOIN keyed k ON k.file_id = previous_file_id
    ) o USING (file_id, grid_id, clock_time)
)
SELECT file_id, file_name, previous_file_id,
    count(*) FILTER (outcome = 'added') AS added, count(*) FILTER (outcome = 'removed') AS removed,
    count(*) FILTER (outcome = 'changed') AS changed, count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM renewals LEFT JOIN compared USING (file_id) GROUP BY ALL
