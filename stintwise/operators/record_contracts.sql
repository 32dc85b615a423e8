-- Validity of race, driver and telemetry rows under their record contracts.
WITH race AS (
    SELECT coalesce(race_id > 0, false) AND coalesce(season BETWEEN 1950 AND 2024, false)
        AND coalesce(round BETWEEN 1 AND 25, false)
        AND coalesce(length(trim(circuit_ref)) > 0, false) AND coalesce(length(trim(race_name)) > 0, false)
        AND coalesce(regexp_full_match(race_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND TRY_CAST(race_date AS DATE) IS NOT NULL, false) AS ok
    FROM races
),
drv AS (
    SELECT coalesce(length(driver_ref) > 0, false) AND coalesce(length(given_name) > 0, false)
        AND coalesce(length(family_name) > 0, false)
        AND (permanent_number IS NULL OR permanent_number BETWEEN 1 AND 99)
        AND (code IS NULL OR length(code) = 3)
        AND coalesce(regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND TRY_CAST(dob AS DATE) IS NOT NULL
            AND year(TRY_CAST(dob AS DATE)) BETWEEN 1900 AND 2009, false)
        AND nationality IS NOT NULL AS ok
    FROM drivers
),
tel AS (
    SELECT race_id IS NOT NULL AND driver IS NOT NULL AND sample_ts IS NOT NULL
        AND coalesce(lap_number >= 1, false) AND coalesce(speed BETWEEN 0 AND 400, false)
        AND coalesce(throttle BETWEEN 0 AND 1, false) AND brake IS NOT NULL
        AND coalesce(n_gear BETWEEN -1 AND 8, false) AND coalesce(rpm BETWEEN 0 AND 20000, false) AS ok
    FROM car_samples
),
c AS (
    SELECT 'race' AS contract, count(*) AS t, count(*) FILTER (WHERE ok) AS v FROM race
    UNION ALL SELECT 'driver', count(*), count(*) FILTER (WHERE ok) FROM drv
    UNION ALL SELECT 'telemetry', count(*), count(*) FILTER (WHERE ok) FROM tel
)
SELECT contract, t AS total_rows, v AS valid_rows, t - v AS invalid_rows,
    CASE WHEN t > 0 THEN v / t END AS valid_rate
FROM c
