-- All model features of the clean laps (the wide table is bound as "lap_table").
SELECT race_id, season, round, driver, lap_number, lap_time, tyre_life, stint, compound,
    mean_throttle, mean_speed, compound_SOFT, compound_MEDIUM, compound_HARD,
    compound_INTERMEDIATE, compound_WET, fuel_consumed, driving_style, lap_time_delta,
    deg_rate_roll3, total_laps, laps_remaining, fuel_load_pct, stint_change, is_pit_lap,
    laps_to_pit, cum_time, position, next_position, position_change, overtake_success,
    gap_ahead, tyre_delta, speed_delta, is_sc_lap, position_5_later, sc_position_change,
    pitted_under_sc
FROM lap_table
