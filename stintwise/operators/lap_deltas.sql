-- Lap deltas columns of the lap feature table (bound as "lap_table").
SELECT race_id, driver, lap_number, lap_time_delta, deg_rate_roll3, total_laps, laps_remaining, fuel_load_pct, stint_change, is_pit_lap, laps_to_pit
FROM lap_table
