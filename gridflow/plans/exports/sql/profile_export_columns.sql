SELECT generate_subscripts(counts, 1)::INT AS position,
    unnest(['Grid_ID', 'Date_Time', 'Roaming_Terminals', 'Remaining_Roaming_Terminals', 'Enter_Roaming_Terminals',
        'Top_10_Countries', 'Grid_Name', 'Town', 'Geo_Location', 'Temperature', 'Precipitation',
        'Average_Unique_Roaming', 'Average_Remaining_Roaming', 'Average_Entries_Roaming', 'unique_countries',
        'average_countries']) AS column_name,
    unnest(['bigint', 'timestamp_ntz', 'double', 'double', 'double', 'string', 'string', 'string', 'string',
        'double', 'double', 'double', 'double', 'double', 'bigint', 'double']) AS type_name,
    row_count, unnest(counts) AS filled
FROM (
    SELECT row_count, list_value(*COLUMNS(* EXCLUDE (row_count))) AS counts
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM enriched_with_rates)
)
