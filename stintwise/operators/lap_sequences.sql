-- Ten-lap histories of nine features with static features and the pit label (training base bound as "tf").
WITH codes AS (
    SELECT circuit_ref, row_number() OVER (ORDER BY circuit_ref) - 1 AS enc
    FROM (SELECT DISTINCT circuit_ref FROM tf WHERE circuit_ref IS NOT NULL)
),
f AS (
    SELECT tf.*, codes.enc,
        [coalesce(CAST(lap_time_ms AS DOUBLE), 0), coalesce(CAST(tire_age_laps AS DOUBLE), 0),
         coalesce(CAST(gap_to_car_ahead_ms AS DOUBLE), 0), coalesce(CAST(gap_to_leader_ms AS DOUBLE), 0),
         coalesce(CAST(position AS DOUBLE), 0), coalesce(CAST(lap_time_delta AS DOUBLE), 0),
         coalesce(CAST(compound_SOFT AS DOUBLE), 0), coalesce(CAST(compound_MEDIUM AS DOUBLE), 0),
         coalesce(CAST(compound_HARD AS DOUBLE), 0)] AS feats
    FROM tf LEFT JOIN codes USING (circuit_ref)
),
h AS (
    SELECT *, list(feats) OVER (PARTITION BY race_id, driver_id ORDER BY lap_number
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history
    FROM f
)
SELECT race_id, driver_id, lap_number, history,
    [coalesce(CAST(enc AS DOUBLE), 0), coalesce(CAST(year AS DOUBLE), 0),
     coalesce(CAST(lap_number AS DOUBLE), 0)] AS static,
    CAST(coalesce(pit_stop_flag, 0) AS INTEGER) AS label
FROM h WHERE len(history) = 10
