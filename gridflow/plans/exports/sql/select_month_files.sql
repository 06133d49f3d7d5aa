SELECT position, source_file, count(record_id) AS records,
    count(*) FILTER (c2 > 0 AND hour(utc_time) >= 9) AS daytime_records,
    min(utc_time) AS first_utc, max(utc_time) AS last_utc
FROM (VALUES (1, 'November2022.csv'), (2, 'December2022.csv'), (3, 'January2023.csv'), (4, 'February2023.csv'))
    season(position, source_file)
LEFT JOIN typed USING (source_file)
GROUP BY ALL
