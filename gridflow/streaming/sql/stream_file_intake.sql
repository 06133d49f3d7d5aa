SELECT file_id, h.file_name,
    CASE WHEN NOT is_csv THEN 'ignored' WHEN header IS NULL THEN 'unreadable' WHEN NOT accepted THEN 'refused'
        ELSE 'loaded' END AS status,
    CASE WHEN accepted THEN count(record_no) END AS records,
    CASE WHEN accepted THEN count(*) FILTER (c2 > 0) END AS positive_records,
    min(clock_time) AS first_time, max(clock_time) AS last_time
FROM headers h LEFT JOIN delivered USING (file_id) GROUP BY file_id, h.file_name, is_csv, header, accepted
