-- Counts of the training inputs and the 500-race gate.
SELECT (SELECT count(DISTINCT race_id) FROM races) AS races,
    (SELECT count(*) FROM lap_timings) AS laps,
    (SELECT count(*) FROM pit_stops) AS stops,
    (SELECT count(*) FROM car_samples) AS telemetry_rows,
    (SELECT count(DISTINCT race_id) FROM races) >= 500 AND (SELECT count(*) FROM lap_timings) > 0
        AS passed
