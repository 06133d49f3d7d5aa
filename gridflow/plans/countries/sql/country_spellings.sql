SELECT *, CASE WHEN country IS NOT NULL
    THEN first_value(token) OVER (PARTITION BY country ORDER BY mentions DESC, token) END AS usual_spelling
FROM (
    SELECT token, nullif(lower(trim(token, ' ')), '') AS country, count(*) AS mentions,
        count(DISTINCT record_id) AS readings
    FROM (SELECT record_id, unnest(string_split(d1, ';')) AS token FROM reading_text) GROUP BY token
)
