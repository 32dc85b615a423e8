-- Lap positions columns of the lap feature table (bound as "lap_table").
SELECT race_id, driver, lap_number, cum_time, position, next_position, position_change, overtake_success, gap_ahead, tyre_delta, speed_delta
FROM lap_table
