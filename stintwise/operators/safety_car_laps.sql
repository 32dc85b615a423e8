-- Safety car laps columns of the lap feature table (bound as "lap_table").
SELECT race_id, driver, lap_number, is_sc_lap, position_5_later, sc_position_change, pitted_under_sc
FROM lap_table
