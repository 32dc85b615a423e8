-- Training base: state rows with race metadata, raw deltas and compound flags (state bound as "state_vectors").
SELECT s.*, r.season AS year, r.circuit_ref, r.race_name,
    s.last_lap_time_ms AS lap_time_ms, s.gap_to_ahead * 1000 AS gap_to_car_ahead_ms,
    s.gap_to_leader * 1000 AS gap_to_leader_ms,
    s.last_lap_time_ms - lag(s.last_lap_time_ms) OVER car AS lap_time_delta,
    s.gap_to_ahead * 1000 - lag(s.gap_to_ahead * 1000) OVER car AS gap_delta,
    CASE WHEN s.tire_compound = 'SOFT' THEN 1 ELSE 0 END AS compound_SOFT,
    CASE WHEN s.tire_compound = 'MEDIUM' THEN 1 ELSE 0 END AS compound_MEDIUM,
    CASE WHEN s.tire_compound = 'HARD' THEN 1 ELSE 0 END AS compound_HARD
FROM state_vectors s JOIN races r USING (race_id)
WINDOW car AS (PARTITION BY s.race_id, s.driver_id ORDER BY s.lap_number)
