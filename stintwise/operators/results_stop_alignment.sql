-- Stop counts per result (expected 0-5) and stops that belong to no result.
WITH res AS (
    SELECT DISTINCT race_id, CASE WHEN driver_ref IS NOT NULL AND regexp_replace(driver_ref, '^\s+|\s+$', '', 'g') <> '' THEN driver_ref WHEN regexp_matches(driver_info, '''driverId''\s*:\s*''([^'']*)''') THEN regexp_extract(driver_info, '''driverId''\s*:\s*''([^'']*)''', 1) END AS driver_id
    FROM (SELECT DISTINCT * FROM race_results)
),
results AS (SELECT * FROM res WHERE driver_id IS NOT NULL),
stops AS (
    SELECT race_id, driver_ref AS driver_id, count(*) AS stops
    FROM (SELECT DISTINCT race_id, driver_ref, stop FROM pit_stops) GROUP BY 1, 2
)
SELECT r.race_id, r.driver_id, 'result' AS kind, CAST(coalesce(s.stops, 0) AS BIGINT) AS stops,
    coalesce(s.stops, 0) BETWEEN 0 AND 5 AS in_range
FROM results r LEFT JOIN stops s USING (race_id, driver_id)
UNION ALL
SELECT s.race_id, s.driver_id, 'orphan', CAST(s.stops AS BIGINT), false
FROM stops s ANTI JOIN results r USING (race_id, driver_id)
