-- Training-grade race laps after the plausibility, retirement, safety-car and outlier steps.
WITH b AS (
    SELECT race_id, driver, lap_number, CASE WHEN regexp_full_match(lap_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(lap_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(lap_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS lap_time, compound, tyre_life, stint
    FROM (SELECT DISTINCT * FROM session_laps WHERE session_type = 'R')
),
s1 AS (SELECT * FROM b WHERE lap_time IS NOT NULL AND lap_time >= 30 AND lap_time <= 500),
retired AS (
    SELECT DISTINCT r.race_id, d.code AS driver
    FROM (SELECT *, CASE WHEN driver_ref IS NOT NULL AND regexp_replace(driver_ref, '^\s+|\s+$', '', 'g') <> '' THEN driver_ref WHEN regexp_matches(driver_info, '''driverId''\s*:\s*''([^'']*)''') THEN regexp_extract(driver_info, '''driverId''\s*:\s*''([^'']*)''', 1) END AS driver_id FROM race_results) r
    JOIN (SELECT DISTINCT driver_ref, code FROM drivers) d ON d.driver_ref = r.driver_id
    WHERE r.position_text = 'R'
),
s2 AS (
    SELECT s1.* FROM (
        SELECT *, max(lap_number) OVER (PARTITION BY race_id, driver) AS last FROM s1) s1
    LEFT JOIN retired t USING (race_id, driver)
    WHERE NOT (t.race_id IS NOT NULL AND coalesce(s1.lap_number = s1.last, false))
),
s3 AS (
    SELECT * FROM (
        SELECT *, median(lap_time) OVER (PARTITION BY race_id, lap_number) AS lm,
            median(lap_time) OVER (PARTITION BY race_id) AS rm FROM s2)
    WHERE NOT (lm > 1.2 * rm)
),
c AS (SELECT s3.*, r.circuit_ref FROM s3 LEFT JOIN races r USING (race_id)),
lim AS (
    SELECT circuit_ref, avg(lap_time) + 3 * stddev_samp(lap_time) AS lim FROM c GROUP BY circuit_ref
)
SELECT race_id, driver, lap_number, lap_time,
    CASE WHEN compound = 'Option' THEN 'Soft' WHEN compound = 'Prime' THEN 'Medium' ELSE compound END
        AS compound,
    tyre_life, stint
FROM c LEFT JOIN lim USING (circuit_ref)
WHERE lim.lim IS NULL OR lap_time <= lim.lim
