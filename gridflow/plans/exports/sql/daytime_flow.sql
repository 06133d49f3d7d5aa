SELECT grid_id AS Grid_ID, utc_time AS Date_Time, c2 AS Roaming_Terminals, c4 AS Remaining_Roaming_Terminals,
    c7 AS Enter_Roaming_Terminals, d1 AS Top_10_Countries, nome AS Grid_Name, freguesia AS Town, wkt AS Geo_Location,
    temp AS Temperature, precip AS Precipitation, c2 / divisor AS Average_Unique_Roaming,
    c4 / divisor AS Average_Remaining_Roaming, c7 / divisor AS Average_Entries_Roaming,
    coalesce(len(list_distinct(string_split(d1, ';'))), 0) AS unique_countries,
    unique_countries / divisor AS average_countries
FROM (
    SELECT *, CASE WHEN hour(utc_time) < 13 THEN 4 WHEN hour(utc_time) < 18 THEN 5 ELSE 6 END AS divisor
    FROM typed
    WHERE source_file IN ('June2022.csv', 'July2022.csv', 'August2022.csv') AND hour(utc_time) >= 9 AND c2 > 0
)
LEFT JOIN grid_cells ON grid_id = grelha_id
LEFT JOIN weather_days w ON utc_time::DATE = w.datetime::DATE
