WITH
reading_text AS (
    SELECT record_id, source_file, grid_id,
        CASE WHEN COLUMNS('^(datetime|c[1247]|d1)$') NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
            THEN COLUMNS('^(datetime|c[1247]|d1)$') END AS "\1"
    FROM readings
),
typed AS (
    SELECT record_id, source_file, grid_id, d1,
        CASE WHEN regexp_full_match(COLUMNS('^(c[1247])$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(COLUMNS('^(c[1247])$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('^(c[1247])$') AS DOUBLE) END AS "\1",
        TRY_CAST(t.day AS DATE) + TRY_CAST(coalesce(nullif(t.clock, ''), '00:00') AS TIME) AS clock_time,
        coalesce(60 * TRY_CAST(t.sign || t.hh AS INT) + TRY_CAST(t.sign || t.mm AS INT), 0) AS offset_minutes,
        clock_time - to_minutes(offset_minutes) AS utc_time
    FROM (
        SELECT *, regexp_extract(datetime,
            '^ *((?:19|20)\d\d-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)'
                || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)? *$',
            ['day', 'clock', 'sign', 'hh', 'mm']) AS parts,
            CASE WHEN parts['hh'] || parts['mm'] <= '1800' THEN parts END AS t
        FROM reading_text
    )
),
located AS (
    SELECT *, clock_time::DATE AS reading_date, date_trunc('month', clock_time)::DATE AS month,
        date_trunc('hour', clock_time) AS hour_start,
        CASE WHEN hour(clock_time) < 9 THEN 'night' WHEN hour(clock_time) < 13 THEN 'morning'
            WHEN hour(clock_time) < 18 THEN 'afternoon' ELSE 'evening' END AS band
    FROM typed WHERE grid_id IS NOT NULL AND clock_time IS NOT NULL
),
active AS (SELECT * FROM located WHERE c2 > 0),
hourly AS (SELECT grid_id, hour_start, avg(c2) AS level FROM active GROUP BY ALL),
daily AS (SELECT grid_id, reading_date, avg(c2) AS level FROM active GROUP BY ALL),
monthly AS (SELECT grid_id, month, avg(c2) AS level FROM active GROUP BY ALL),
listed AS (
    SELECT record_id, grid_id, reading_date, month, band, country,
        row_number() OVER (PARTITION BY record_id ORDER BY min(written_at)) AS position
    FROM (
        SELECT *, lower(trim(unnest(string_split(d1, ';')), ' ')) AS country,
            generate_subscripts(string_split(d1, ';'), 1) AS written_at
        FROM active
    )
    WHERE country <> '' GROUP BY record_id, grid_id, reading_date, month, band, country
),
towns AS (SELECT grelha_id AS grid_id, min(freguesia) AS town, min(nome) AS place FROM grid_cells GROUP BY ALL),
weather AS (
    SELECT datetime::DATE AS reading_date, avg(temp) FILTER (isfinite(temp)) AS temp,
        avg(precip) FILTER (isfinite(precip)) AS precip
    FROM weather_days WHERE datetime IS NOT NULL GROUP BY ALL
),
holiday_dates AS (
    SELECT DISTINCT TRY_CAST(holiday_date AS DATE) AS day FROM holidays
    WHERE TRY_CAST(holiday_date AS DATE)::VARCHAR = holiday_date AND list_year = holiday_date[1:4]
),
outlines AS (
    SELECT grelha_id AS grid_id, arg_min(xs, wkt) AS xs, arg_min(ys, wkt) AS ys
    FROM (
        SELECT grelha_id, wkt,
            TRY_CAST(regexp_extract_all(wkt, '(-?\d+) (-?\d+)', 1) AS BIGINT[]) AS xs,
            TRY_CAST(regexp_extract_all(wkt, '(-?\d+) (-?\d+)', 2) AS BIGINT[]) AS ys
        FROM grid_cells
        WHERE regexp_full_match(wkt, 'POLYGON \(\((-?\d{1,7} -?\d{1,7}, ?)+-?\d{1,7} -?\d{1,7}\)\)')
            OR regexp_full_match(wkt, 'MULTIPOLYGON \(\(\((-?\d{1,7} -?\d{1,7}, ?)+-?\d{1,7} -?\d{1,7}\)\)\)')
    )
    WHERE len(xs) >= 4 AND xs[1] = xs[-1] AND ys[1] = ys[-1] GROUP BY ALL
),
vertices AS (SELECT DISTINCT grid_id, unnest(xs) AS x, unnest(ys) AS y FROM outlines),
neighbours AS (
    SELECT a.grid_id, b.grid_id AS neighbour_id, count(*) AS shared_vertices
    FROM vertices a JOIN vertices b USING (x, y) WHERE a.grid_id <> b.grid_id GROUP BY ALL
),
enriched AS (
    SELECT record_id, source_file, grid_id AS Grid_ID, clock_time AS Date_Time, c2 AS Roaming_Terminals,
        c4 AS Remaining_Roaming_Terminals, c7 AS Enter_Roaming_Terminals, d1 AS Top_10_Countries,
        nome AS Grid_Name, freguesia AS Town, wkt AS Geo_Location, temp AS Temperature, precip AS Precipitation
    FROM typed
    LEFT JOIN grid_cells ON grid_id = grelha_id
    LEFT JOIN weather_days w ON clock_time::DATE = w.datetime::DATE
    WHERE c2 > 0
),
enriched_with_rates AS (
    SELECT * EXCLUDE (record_id, source_file, divisor),
        Roaming_Terminals / divisor AS Average_Unique_Roaming,
        Remaining_Roaming_Terminals / divisor AS Average_Remaining_Roaming,
        Enter_Roaming_Terminals / divisor AS Average_Entries_Roaming,
        coalesce(len(list_distinct(string_split(Top_10_Countries, ';'))), 0) AS unique_countries,
        unique_countries / divisor AS average_countries
    FROM (
        SELECT *, CASE WHEN hour(Date_Time) BETWEEN 9 AND 12 THEN 4 WHEN hour(Date_Time) BETWEEN 13 AND 17 THEN 5
            ELSE 6 END AS divisor
        FROM enriched
    )
),
-- A blob prints its special bytes as \xNN, which read as the JSON escape \u00NN is their Latin-1 character.
file_text AS (
    SELECT 'readings' AS kind, file_id, file_name,
        ('"' || replace(file_bytes::VARCHAR, '\x', '\u00') || '"')::JSON ->> '$' AS text
    FROM reading_files
    UNION ALL
    SELECT 'notes', file_id, file_name, try(decode(file_bytes)) FROM note_files
),
file_lines AS (
    SELECT kind, file_id, file_name, record_no,
        list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (
            SELECT kind, file_id, file_name, list_filter(
                regexp_extract_all(text, '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,\r\n]*))*'),
                lambda line: line <> '') AS lines
            FROM file_text
        )
    )
),
headers AS (
    SELECT f.file_id, f.file_name, l.fields AS header, f.file_name LIKE '%.csv' AS is_csv,
        CASE WHEN header IS NOT NULL THEN list_filter(['Grid_ID', 'Datetime', 'C2', 'C4', 'C7', 'D1'],
            lambda name: NOT list_contains(l.fields, name)) END AS missing_columns,
        coalesce(is_csv AND len(missing_columns) = 0, false) AS accepted
    FROM reading_files f LEFT JOIN file_lines l ON l.kind = 'readings' AND l.file_id = f.file_id AND l.record_no = 0
),
file_records AS (
    SELECT h.*, record_no,
        list_transform(fields,
            lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN f END) AS filled,
        filled[list_position(header, 'Grid_ID')] AS grid_id, filled[list_position(header, 'Datetime')] AS datetime,
        filled[list_position(header, 'C1')] AS c1, filled[list_position(header, 'C2')] AS c2,
        filled[list_position(header, 'C4')] AS c4, filled[list_position(header, 'C7')] AS c7,
        filled[list_position(header, 'D1')] AS d1
    FROM headers h JOIN file_lines l ON l.kind = 'readings' AND l.file_id = h.file_id AND l.record_no > 0
),
typed_records AS (
    SELECT file_id, file_name, header, accepted, record_no, d1,
        CASE WHEN regexp_full_match(grid_id, ' *[+-]?\d+ *') THEN TRY_CAST(grid_id AS BIGINT) END AS grid_id,
        CASE WHEN regexp_full_match(COLUMNS('^(c[247])$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(COLUMNS('^(c[247])$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('^(c[247])$') AS DOUBLE) END AS "\1",
        TRY_CAST(t.day AS DATE) + TRY_CAST(coalesce(nullif(t.clock, ''), '00:00') AS TIME) AS clock_time,
        clock_time - to_minutes(coalesce(60 * TRY_CAST(t.sign || t.hh AS INT) + TRY_CAST(t.sign || t.mm AS INT), 0))
            AS utc_time
    FROM (
        SELECT *, regexp_extract(datetime,
            '^ *((?:19|20)\d\d-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)'
                || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)? *$',
            ['day', 'clock', 'sign', 'hh', 'mm']) AS parts,
            CASE WHEN parts['hh'] || parts['mm'] <= '1800' THEN parts END AS t
        FROM file_records
    )
),
delivered AS (
    SELECT * EXCLUDE (header, accepted) FROM typed_records WHERE accepted
)
