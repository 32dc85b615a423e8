-- Findings with a non-zero count: lap outliers per circuit, rule breaks, races without telemetry.
WITH laps AS (
    SELECT r.circuit_ref, CASE WHEN regexp_full_match(lap_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(lap_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(lap_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS lap_s
    FROM session_laps s JOIN races r USING (race_id) WHERE s.session_type = 'R'
),
stats AS (
    SELECT circuit_ref, count(lap_s) AS n, avg(lap_s) AS m, stddev_samp(lap_s) AS sd
    FROM laps WHERE lap_s IS NOT NULL GROUP BY circuit_ref
),
stops AS (SELECT CAST((CASE WHEN regexp_full_match(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(duration, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 9)) WHEN regexp_full_match(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '([0-9]+):([0-9]+[.]?[0-9]*)') THEN CAST(regexp_extract(regexp_replace(duration, '^\s+|\s+$', '', 'g'), '^([0-9]+):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(regexp_replace(duration, '^\s+|\s+$', '', 'g'), ':(.*)$', 1) AS DECIMAL(30, 9)) END) AS DOUBLE) AS d FROM pit_stops),
f AS (
    SELECT 'lap_time_outlier' AS "check", l.circuit_ref AS subject, 'WARNING' AS severity,
        count(*) AS finding_count
    FROM laps l JOIN stats s USING (circuit_ref)
    WHERE l.lap_s IS NOT NULL AND s.n >= 5 AND s.sd > 0 AND abs(l.lap_s - s.m) / s.sd > 3
    GROUP BY l.circuit_ref
    UNION ALL SELECT 'null_driver', NULL, 'ERROR', count(*) FILTER (WHERE driver IS NULL)
        FROM session_laps
    UNION ALL SELECT 'invalid_compound', NULL, 'WARNING', count(*) FILTER (WHERE compound IS NOT NULL
        AND compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN'))
        FROM session_laps
    UNION ALL SELECT 'speed_range', NULL, 'WARNING', count(*) FILTER (WHERE speed < 0 OR speed > 400)
        FROM car_samples
    UNION ALL SELECT 'throttle_range', NULL, 'WARNING',
        count(*) FILTER (WHERE throttle < 0 OR throttle > 100) FROM car_samples
    UNION ALL SELECT 'gear_range', NULL, 'WARNING', count(*) FILTER (WHERE n_gear < 0 OR n_gear > 8)
        FROM car_samples
    UNION ALL SELECT 'rpm_range', NULL, 'WARNING', count(*) FILTER (WHERE rpm < 0 OR rpm > 20000)
        FROM car_samples
    UNION ALL SELECT 'stop_too_short', NULL, 'WARNING', count(*) FILTER (WHERE d < 1.5) FROM stops
    UNION ALL SELECT 'stop_too_long', NULL, 'WARNING', count(*) FILTER (WHERE d > 60) FROM stops
    UNION ALL SELECT 'empty_session', CAST(race_id AS VARCHAR), 'WARNING', 1
        FROM (SELECT DISTINCT race_id FROM races
              WHERE race_id NOT IN (SELECT DISTINCT race_id FROM car_samples WHERE race_id IS NOT NULL))
)
SELECT "check", subject, severity, CAST(finding_count AS BIGINT) AS finding_count
FROM f WHERE finding_count > 0
