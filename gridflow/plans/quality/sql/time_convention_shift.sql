SELECT source_file, offset_minutes, count(*) AS readings,
    count(*) FILTER (clock_time::DATE <> utc_time::DATE) AS date_changes,
    count(*) FILTER ((hour(clock_time) BETWEEN 9 AND 12) <> (hour(utc_time) BETWEEN 9 AND 12)
        OR (hour(clock_time) BETWEEN 13 AND 17) <> (hour(utc_time) BETWEEN 13 AND 17)) AS divisor_changes,
    count(*) FILTER (hour(clock_time) >= 9 AND hour(utc_time) < 9) AS daytime_lost,
    count(*) FILTER (hour(clock_time) < 9 AND hour(utc_time) >= 9) AS daytime_gained
FROM typed WHERE clock_time IS NOT NULL AND c2 > 0 GROUP BY ALL
