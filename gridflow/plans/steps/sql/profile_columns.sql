SELECT generate_subscripts(counts, 1)::INT AS position,
    unnest(['record_id', 'grid_id', 'clock_time', 'c2', 'c4', 'c7', 'd1']) AS column_name,
    unnest(['bigint', 'bigint', 'timestamp_ntz', 'double', 'double', 'double', 'string']) AS type_name,
    row_count, unnest(counts) AS filled
FROM (
    SELECT count(*) AS row_count,
        [count(record_id), count(grid_id), count(clock_time), count(c2), count(c4), count(c7), count(d1)] AS counts
    FROM typed
)
