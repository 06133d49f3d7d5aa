SELECT record_id, t.source_file, list_filter([
    CASE WHEN t.grid_id IS NULL THEN 'no_cell' END,
    CASE WHEN clock_time IS NULL THEN 'no_time' END,
    CASE WHEN list_count([t.c1, t.c2, t.c4, t.c7]) < list_count([r.c1, r.c2, r.c4, r.c7]) THEN 'bad_number' END,
    CASE WHEN t.c1 < 0 OR t.c2 < 0 OR t.c4 < 0 OR t.c7 < 0 THEN 'negative_count' END,
    CASE WHEN t.c4 > t.c2 OR t.c2 > t.c1 THEN 'inconsistent_counts' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM typed t JOIN reading_text r USING (record_id)
WHERE len(reasons) > 0
