SELECT source_file, count(*) AS records, count(*) FILTER (seconds > 0) AS late,
    count(*) FILTER (seconds > 3600) AS over_hour, count(*) FILTER (seconds > 86400) AS over_day,
    max(seconds) AS max_late_seconds
FROM (
    SELECT source_file,
        (epoch_us(max(clock_time) OVER (PARTITION BY grid_id ORDER BY record_id)) - epoch_us(clock_time)) / 1e6
            AS seconds
    FROM located
)
GROUP BY ALL
