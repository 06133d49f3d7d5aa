SELECT grid_id, clock_time, count(*) AS records, count(DISTINCT source_file) AS files,
    count(DISTINCT (c2, c4, c7, d1)) AS versions, min(c2) AS min_c2, max(c2) AS max_c2,
    max(record_id) AS last_record_id
FROM located GROUP BY ALL HAVING count(*) > 1
