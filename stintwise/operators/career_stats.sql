-- Career totals per driver, with drivers seen only in lap data at zero.
WITH res AS (
    SELECT *, CASE WHEN driver_ref IS NOT NULL AND regexp_replace(driver_ref, '^\s+|\s+$', '', 'g') <> '' THEN driver_ref WHEN regexp_matches(driver_info, '''driverId''\s*:\s*''([^'']*)''') THEN regexp_extract(driver_info, '''driverId''\s*:\s*''([^'']*)''', 1) END AS driver_id FROM (SELECT DISTINCT * FROM race_results)
),
with_results AS (
    SELECT driver_id, count(*) AS results, count(DISTINCT race_id) AS races,
        count(*) FILTER (WHERE position = 1) AS wins,
        count(*) FILTER (WHERE position <= 3) AS podiums,
        coalesce(sum(points), 0.0) AS points,
        list_sort(list_distinct(list(season))) AS seasons
    FROM res WHERE driver_id IS NOT NULL GROUP BY driver_id
),
from_laps AS (
    SELECT driver_ref AS driver_id, CAST(0 AS BIGINT) AS results, count(DISTINCT race_id) AS races,
        CAST(0 AS BIGINT) AS wins, CAST(0 AS BIGINT) AS podiums, 0.0 AS points,
        list_sort(list_distinct(list(season))) AS seasons
    FROM lap_timings
    WHERE driver_ref IS NOT NULL AND driver_ref NOT IN (SELECT driver_id FROM with_results)
    GROUP BY driver_ref
)
SELECT * FROM with_results UNION ALL SELECT * FROM from_laps
