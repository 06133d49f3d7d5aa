SELECT record_id, grid_id AS Grid_ID, clock_time AS Date_Time, c2 AS Roaming_Terminals,
    c4 AS Remaining_Roaming_Terminals, c7 AS Enter_Roaming_Terminals, d1 AS Top_10_Countries
FROM typed
