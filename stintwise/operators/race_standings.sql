-- Standings of each race at its last lap, rounded for display (state bound as "state_vectors").
WITH s AS (
    SELECT *, max(lap_number) OVER (PARTITION BY race_id) AS last_lap FROM state_vectors
)
SELECT race_id, lap_number,
    CAST(row_number() OVER (PARTITION BY race_id ORDER BY
        CASE WHEN position IS NULL OR position = 0 THEN 99 ELSE position END, driver_id) AS INTEGER)
        AS rank,
    driver_id, position, round(gap_to_leader, 3) AS gap_to_leader,
    round(gap_to_ahead, 3) AS gap_to_ahead, round(last_lap_time_ms / 1000.0, 1) AS last_lap_s,
    tire_compound, pit_stops_count
FROM s WHERE lap_number = last_lap
