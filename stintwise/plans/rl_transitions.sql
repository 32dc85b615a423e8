-- Transitions between consecutive laps of every car, 2018-2024 (state bound as "state_vectors").
WITH s AS (
    SELECT *, lead(position) OVER car AS n_position, lead(gap_to_leader) OVER car AS n_gap_to_leader,
        lead(gap_to_ahead) OVER car AS n_gap_to_ahead, lead(tire_age_laps) OVER car AS n_tire_age_laps,
        lead(pit_stops_count) OVER car AS n_pit_stops_count,
        lead(fuel_remaining_kg) OVER car AS n_fuel_remaining_kg,
        lead(last_lap_time_ms) OVER car AS n_last_lap_time_ms,
        lead(tire_compound) OVER car AS n_tire_compound,
        lead(lap_number) OVER car AS n_lap
    FROM state_vectors WHERE season BETWEEN 2018 AND 2024
    WINDOW car AS (PARTITION BY race_id, driver_id ORDER BY lap_number)
)
SELECT race_id, driver_id, lap_number, CAST(coalesce(position, 0) AS DOUBLE) AS position,
    coalesce(tire_compound, '') AS tire_compound, coalesce(weather, 'dry') AS weather,
    CAST(CASE WHEN coalesce(n_pit_stops_count, 0) > coalesce(pit_stops_count, 0) THEN 1 ELSE 0 END
        AS INTEGER) AS pit,
    CASE WHEN coalesce(n_pit_stops_count, 0) > coalesce(pit_stops_count, 0)
        THEN coalesce(n_tire_compound, '') ELSE '' END AS compound,
    CASE WHEN last_lap_time_ms > 0 AND best_lap_time_ms > 0
              AND last_lap_time_ms / best_lap_time_ms < 1.005 THEN 'PUSH'
         WHEN last_lap_time_ms > 0 AND best_lap_time_ms > 0
              AND last_lap_time_ms / best_lap_time_ms > 1.02 THEN 'SAVE'
         ELSE 'BALANCED' END AS driving_mode,
    CAST(coalesce(position, 0) - coalesce(n_position, 0) AS DOUBLE) AS reward,
    CAST(coalesce(n_position, 0) AS DOUBLE) AS next_position,
    CAST(coalesce(n_gap_to_leader, 0) AS DOUBLE) AS next_gap_to_leader,
    CAST(coalesce(n_gap_to_ahead, 0) AS DOUBLE) AS next_gap_to_ahead,
    CAST(coalesce(n_tire_age_laps, 0) AS DOUBLE) AS next_tire_age_laps,
    CAST(coalesce(n_pit_stops_count, 0) AS DOUBLE) AS next_pit_stops_count,
    CAST(coalesce(n_fuel_remaining_kg, 0) AS DOUBLE) AS next_fuel_remaining_kg,
    CAST(coalesce(n_last_lap_time_ms, 0) AS DOUBLE) AS next_last_lap_time_ms,
    coalesce(n_tire_compound, '') AS next_tire_compound
FROM s WHERE n_lap IS NOT NULL
