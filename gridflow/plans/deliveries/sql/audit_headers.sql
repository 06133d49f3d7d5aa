SELECT file_id, file_name,
    CASE WHEN header IS NULL THEN 'unreadable' WHEN len(missing_columns) > 0 THEN 'missing_columns'
        WHEN header <> ['Grid_ID', 'Datetime', 'C2', 'C4', 'C7', 'D1'] THEN 'wrong_order' ELSE 'ok' END AS status,
    header, missing_columns, CASE WHEN header IS NULL THEN 'The file has no header.' END AS error
FROM headers WHERE is_csv
