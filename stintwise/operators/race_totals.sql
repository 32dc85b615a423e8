-- Recorded race totals, final positions and laps, from the per-lap state.
SELECT race_id, driver_id, CAST(sum(coalesce(last_lap_time_ms, 0)) AS BIGINT) AS total_ms,
    CAST(coalesce(arg_max(position, lap_number), 0) AS INTEGER) AS final_position,
    CAST(max(lap_number) AS INTEGER) AS laps
FROM state_vectors GROUP BY race_id, driver_id
