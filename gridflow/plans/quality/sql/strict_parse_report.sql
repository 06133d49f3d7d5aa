SELECT source_file, field, count(*) FILTER (text IS NULL) AS missing, count(*) FILTER (ok) AS valid,
    count(text) FILTER (NOT ok) AS bad,
    min(record_id) FILTER (text IS NOT NULL AND NOT ok) AS first_bad_id,
    arg_min(text, record_id) FILTER (text IS NOT NULL AND NOT ok) AS first_bad_text
FROM (
    SELECT record_id, t.source_file, unnest(['datetime', 'c2', 'c4', 'c7']) AS field,
        unnest([r.datetime, r.c2, r.c4, r.c7]) AS text,
        unnest([clock_time IS NOT NULL, t.c2 IS NOT NULL, t.c4 IS NOT NULL, t.c7 IS NOT NULL]) AS ok
    FROM typed t JOIN reading_text r USING (record_id)
)
GROUP BY ALL
