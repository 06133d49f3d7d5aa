SELECT source_file, count(*) AS records, count(*) FILTER (fate = 'not_first') AS not_first,
    count(*) FILTER (fate = 'not_positive') AS not_positive, count(*) FILTER (fate = 'outside_study') AS outside_study,
    count(*) FILTER (fate = 'kept') AS kept, coalesce(sum(copies) FILTER (fate = 'kept'), 0)::BIGINT AS exported
FROM (
    SELECT record_id, source_file, CASE
        WHEN record_id > min(record_id) OVER (PARTITION BY source_file, grid_id, date_trunc('hour', clock_time))
            THEN 'not_first'
        WHEN c2 IS NULL OR c2 <= 0 THEN 'not_positive'
        WHEN grid_id IN (SELECT grid_id FROM study_cells) THEN 'kept' ELSE 'outside_study' END AS fate
    FROM typed
)
LEFT JOIN (SELECT record_id, count(*) AS copies FROM enriched GROUP BY ALL) USING (record_id)
GROUP BY ALL
