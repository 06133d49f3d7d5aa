SELECT file_id, record_no, grid_id AS Grid_ID, clock_time AS Date_Time, c2 AS Roaming_Terminals,
    c4 AS Remaining_Roaming_Terminals, c7 AS Enter_Roaming_Terminals, d1 AS Top_10_Countries, nome AS Grid_Name,
    freguesia AS Town, wkt AS Geo_Location, temp AS Temperature, precip AS Precipitation
FROM delivered
LEFT JOIN grid_cells ON grid_id = grelha_id
LEFT JOIN weather_days w ON clock_time::DATE = w.datetime::DATE
WHERE c2 > 0 AND file_id IN (SELECT max(file_id) FROM headers WHERE accepted GROUP BY file_name)
