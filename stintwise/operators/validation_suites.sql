-- The four raw-data check suites with failed and total counts.
WITH lt AS (SELECT CAST(round((CASE WHEN regexp_full_match(regexp_replace(time, '^\s+|\s+$', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(time, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 9)) WHEN regexp_full_match(regexp_replace(time, '^\s+|\s+$', '', 'g'), '([0-9]+):([0-9]+[.]?[0-9]*)') THEN CAST(regexp_extract(regexp_replace(time, '^\s+|\s+$', '', 'g'), '^([0-9]+):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(regexp_replace(time, '^\s+|\s+$', '', 'g'), ':(.*)$', 1) AS DECIMAL(30, 9)) END) * 1000) AS BIGINT) / 1000.0 AS s, * FROM lap_timings),
ps AS (SELECT CAST((CASE WHEN regexp_full_match(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(duration, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 9)) WHEN regexp_full_match(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '([0-9]+):([0-9]+[.]?[0-9]*)') THEN CAST(regexp_extract(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '^([0-9]+):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(regexp_replace(duration, '^\s+|\s+$', '', 'g'), ':(.*)$', 1) AS DECIMAL(30, 9)) END) AS DOUBLE) AS d, * FROM pit_stops),
dup AS (
    SELECT coalesce(sum(n - 1), 0) AS extra FROM (
        SELECT count(*) AS n FROM race_results WHERE position IS NOT NULL GROUP BY race_id, position)
),
rows AS (
    SELECT 'laps' AS dataset, 'columns_exist' AS "check", true AS critical, 0 AS failed,
        (SELECT count(*) FROM lap_timings) AS total, NULL AS lo, NULL AS hi, NULL AS range_total
    UNION ALL SELECT 'laps', 'driver_not_null', true, count(*) FILTER (WHERE driver_ref IS NULL),
        count(*), NULL, NULL, NULL FROM lap_timings
    UNION ALL SELECT 'laps', 'lap_time_range', false, count(*) FILTER (WHERE s < 60 OR s > 300),
        count(s), min(s), max(s), count(s) FROM lt
    UNION ALL SELECT 'laps', 'lap_positive', false, count(*) FILTER (WHERE lap <= 0), count(*),
        NULL, NULL, NULL FROM lap_timings
    UNION ALL SELECT 'telemetry', 'speed_range', false, count(*) FILTER (WHERE speed < 0 OR speed > 400),
        count(speed), min(speed), max(speed), count(speed) FROM car_samples
    UNION ALL SELECT 'telemetry', 'throttle_range', false,
        count(*) FILTER (WHERE throttle < 0 OR throttle > 100), count(throttle), min(throttle),
        max(throttle), count(throttle) FROM car_samples
    UNION ALL SELECT 'telemetry', 'gear_range', false, count(*) FILTER (WHERE n_gear < 0 OR n_gear > 8),
        count(n_gear), min(n_gear), max(n_gear), count(n_gear) FROM car_samples
    UNION ALL SELECT 'telemetry', 'rpm_range', false, count(*) FILTER (WHERE rpm < 0 OR rpm > 20000),
        count(rpm), min(rpm), max(rpm), count(rpm) FROM car_samples
    UNION ALL SELECT 'results', 'position_range', false,
        count(*) FILTER (WHERE position < 1 OR position > 20), count(position), min(position),
        max(position), count(position) FROM race_results
    UNION ALL SELECT 'results', 'position_unique', false, (SELECT extra FROM dup), count(*),
        NULL, NULL, NULL FROM race_results
    UNION ALL SELECT 'pit_stops', 'duration_range', false, count(*) FILTER (WHERE d < 1.5 OR d > 60),
        count(d), min(d), max(d), count(d) FROM ps
    UNION ALL SELECT 'pit_stops', 'driver_not_null', false, count(*) FILTER (WHERE driver_ref IS NULL),
        count(*), NULL, NULL, NULL FROM pit_stops
)
SELECT dataset, "check",
    CASE WHEN range_total IS NOT NULL THEN failed = 0 AND range_total > 0 ELSE failed = 0 END AS passed,
    critical, CAST(failed AS BIGINT) AS failed_rows, CAST(total AS BIGINT) AS total_rows,
    CAST(lo AS DOUBLE) AS min_value, CAST(hi AS DOUBLE) AS max_value
FROM rows
