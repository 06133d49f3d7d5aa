SELECT file_id, position::INT AS position, column_name,
    CASE WHEN count(v) = 0 THEN 'empty'
        WHEN count(v) = count_if(regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'integer'
        WHEN count(v) = count_if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(v AS DOUBLE))) THEN 'number'
        WHEN count(v) = count_if(TRY_CAST(v[:10] AS DATE) IS NOT NULL AND regexp_full_match(v,
            '(19|20)\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')) THEN 'time'
        ELSE 'text' END AS inferred_type,
    count(record_no) AS records, count(v) AS filled
FROM (
    SELECT c.*, record_no, trim(r.filled[position], ' ') AS v
    FROM (
        SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS position
        FROM headers WHERE is_csv
    ) c
    LEFT JOIN file_records r USING (file_id)
)
GROUP BY file_id, position, column_name
