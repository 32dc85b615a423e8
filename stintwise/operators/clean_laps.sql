-- Plausible complete race laps with telemetry, compound flags, fuel use and style.
WITH s AS (
    SELECT DISTINCT * FROM session_laps
    WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL
),
secs AS (
    SELECT race_id, season, round, driver, lap_number,
        CASE WHEN regexp_full_match(lap_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(lap_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(lap_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS lap_time,
        tyre_life, stint, compound
    FROM s
),
tel AS (
    SELECT race_id, driver, CAST(lap_number AS DOUBLE) AS lap_number,
        avg(throttle) AS mean_throttle, avg(speed) AS mean_speed
    FROM (SELECT DISTINCT * FROM car_samples)
    WHERE session_type = 'R' AND lap_number IS NOT NULL
    GROUP BY race_id, driver, lap_number
),
kept AS (
    SELECT secs.*, tel.mean_throttle, tel.mean_speed
    FROM secs JOIN tel USING (race_id, driver, lap_number)
    WHERE lap_time IS NOT NULL AND tyre_life IS NOT NULL AND compound IS NOT NULL
      AND mean_throttle IS NOT NULL AND lap_time > 60 AND lap_time < 200
),
q AS (
    SELECT quantile_cont(mean_throttle, 0.33) AS q33, quantile_cont(mean_throttle, 0.66) AS q66
    FROM kept
)
SELECT race_id, season, round, driver, lap_number, lap_time, tyre_life, stint, compound,
    mean_throttle, mean_speed,
    CASE WHEN upper(compound) = 'SOFT' THEN 1 ELSE 0 END AS compound_SOFT,
    CASE WHEN upper(compound) = 'MEDIUM' THEN 1 ELSE 0 END AS compound_MEDIUM,
    CASE WHEN upper(compound) = 'HARD' THEN 1 ELSE 0 END AS compound_HARD,
    CASE WHEN upper(compound) = 'INTERMEDIATE' THEN 1 ELSE 0 END AS compound_INTERMEDIATE,
    CASE WHEN upper(compound) = 'WET' THEN 1 ELSE 0 END AS compound_WET,
    1.8 * mean_throttle / 70 AS fuel_consumed,
    CAST(CASE WHEN mean_throttle < q33 THEN 0 WHEN mean_throttle > q66 THEN 2 ELSE 1 END AS INTEGER)
        AS driving_style
FROM kept, q
