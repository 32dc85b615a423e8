-- Sequence features standardised with training-season statistics (training base bound as "tf").
WITH fit AS (SELECT * FROM tf WHERE year < (SELECT max(year) FROM tf)),
st AS (
    SELECT avg(lap_time_ms) AS m1, stddev_samp(lap_time_ms) AS s1,
        avg(tire_age_laps) AS m2, stddev_samp(tire_age_laps) AS s2,
        avg(gap_to_car_ahead_ms) AS m3, stddev_samp(gap_to_car_ahead_ms) AS s3,
        avg(gap_to_leader_ms) AS m4, stddev_samp(gap_to_leader_ms) AS s4,
        avg(position) AS m5, stddev_samp(position) AS s5,
        avg(lap_time_delta) AS m6, stddev_samp(lap_time_delta) AS s6
    FROM fit
)
SELECT race_id, driver_id, lap_number,
    (lap_time_ms - m1) / CASE WHEN s1 IS NULL OR s1 = 0 THEN 1 ELSE s1 END AS lap_time_ms_z,
    (tire_age_laps - m2) / CASE WHEN s2 IS NULL OR s2 = 0 THEN 1 ELSE s2 END AS tire_age_laps_z,
    (gap_to_car_ahead_ms - m3) / CASE WHEN s3 IS NULL OR s3 = 0 THEN 1 ELSE s3 END AS gap_to_car_ahead_ms_z,
    (gap_to_leader_ms - m4) / CASE WHEN s4 IS NULL OR s4 = 0 THEN 1 ELSE s4 END AS gap_to_leader_ms_z,
    (position - m5) / CASE WHEN s5 IS NULL OR s5 = 0 THEN 1 ELSE s5 END AS position_z,
    (lap_time_delta - m6) / CASE WHEN s6 IS NULL OR s6 = 0 THEN 1 ELSE s6 END AS lap_time_delta_z
FROM tf, st
