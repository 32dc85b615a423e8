-- Representation statistics of race laps for the 11 era, team, circuit and weather slices.
WITH base AS (SELECT DISTINCT race_id, season, round, driver_ref, lap, position, time FROM lap_timings),
teams AS (
    SELECT race_id, driver_id AS driver_ref, min(constructor_name) AS constructor_name
    FROM (SELECT *, CASE WHEN driver_ref IS NOT NULL AND regexp_replace(driver_ref, '^\s+|\s+$', '', 'g') <> '' THEN driver_ref WHEN regexp_matches(driver_info, '''driverId''\s*:\s*''([^'']*)''') THEN regexp_extract(driver_info, '''driverId''\s*:\s*''([^'']*)''', 1) END AS driver_id FROM race_results) WHERE driver_id IS NOT NULL
    GROUP BY 1, 2
),
wet AS (
    SELECT race_id, bool_or(coalesce(lower(regexp_replace(rainfall, '^\s+|\s+$', '', 'g'))
        IN ('true', '1', '1.0'), false)) AS wet
    FROM session_laps GROUP BY race_id
),
rows AS (
    SELECT CAST(round((CASE WHEN regexp_full_match(regexp_replace(time, '^\s+|\s+$', '', 'g'), '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(regexp_replace(time, '^\s+|\s+$', '', 'g') AS DECIMAL(30, 9)) WHEN regexp_full_match(regexp_replace(time, '^\s+|\s+$', '', 'g'), '([0-9]+):([0-9]+[.]?[0-9]*)') THEN CAST(regexp_extract(regexp_replace(time, '^\s+|\s+$', '', 'g'), '^([0-9]+):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(regexp_replace(time, '^\s+|\s+$', '', 'g'), ':(.*)$', 1) AS DECIMAL(30, 9)) END) * 1000) AS BIGINT) / 1000.0 AS s,
        (CAST(b.race_id IS NULL AS INT) + CAST(b.season IS NULL AS INT) + CAST(b.round IS NULL AS INT)
         + CAST(b.driver_ref IS NULL AS INT) + CAST(b.lap IS NULL AS INT)
         + CAST(b.position IS NULL AS INT) + CAST(b.time IS NULL AS INT)) AS nulls,
        CASE WHEN b.season < 2010 THEN 'pre-2010 (NA)' WHEN b.season <= 2013 THEN '2010-2013 (V8 KERS)'
            ELSE '2014+ (hybrid)' END AS era,
        translate(lower(t.constructor_name), ' -', '__') AS team_n,
        translate(lower(r.circuit_ref), ' -', '__') AS circ_n,
        CASE WHEN coalesce(w.wet, false) THEN 'wet' ELSE 'dry' END AS weather
    FROM base b LEFT JOIN teams t USING (race_id, driver_ref)
    LEFT JOIN races r USING (race_id) LEFT JOIN wet w USING (race_id)
),
tagged AS (
    SELECT *,
        CASE WHEN regexp_matches(coalesce(team_n, ''), 'ferrari|mercedes|red_bull|mclaren|williams|lotus_f1|brawn|renault|alpine') THEN 'top'
            WHEN regexp_matches(coalesce(team_n, ''), 'force_india|racing_point|aston_martin|haas|alfa|toro_rosso|alphatauri|sauber') THEN 'mid'
            ELSE 'backmarker' END AS team,
        CASE WHEN regexp_matches(coalesce(circ_n, ''), 'monaco|singapore|baku|azerbaijan|jeddah|las_vegas|miami|long_beach') THEN 'street'
            WHEN regexp_matches(coalesce(circ_n, ''), 'albert_park|hungaroring|marina_bay|istanbul') THEN 'mixed'
            ELSE 'permanent' END AS circuit
    FROM rows
),
members AS (
    SELECT 'era' AS dimension, era AS slice, s, nulls FROM tagged
    UNION ALL SELECT 'team', team, s, nulls FROM tagged
    UNION ALL SELECT 'circuit', circuit, s, nulls FROM tagged
    UNION ALL SELECT 'weather', weather, s, nulls FROM tagged
),
per AS (
    SELECT dimension, slice, count(*) AS n, avg(s) AS m, stddev_samp(s) AS sd, sum(nulls) AS nc
    FROM members GROUP BY 1, 2
),
fixed AS (
    SELECT * FROM (VALUES ('era', 'pre-2010 (NA)'), ('era', '2010-2013 (V8 KERS)'),
        ('era', '2014+ (hybrid)'), ('team', 'top'), ('team', 'mid'), ('team', 'backmarker'),
        ('circuit', 'street'), ('circuit', 'mixed'), ('circuit', 'permanent'), ('weather', 'wet'),
        ('weather', 'dry')) v(dimension, slice)
)
SELECT f.dimension, f.slice, CAST(coalesce(p.n, 0) AS BIGINT) AS lap_count,
    round(coalesce(100.0 * coalesce(p.n, 0) / (SELECT count(*) FROM base), 0.0), 1) AS share,
    round(p.m, 1) AS mean_lap_s, round(p.sd, 1) AS std_lap_s,
    round(100.0 * p.nc / (p.n * 7), 1) AS null_pct
FROM fixed f LEFT JOIN per p USING (dimension, slice)
