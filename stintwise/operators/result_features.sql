-- Clean results with label codes and recent-form averages.
WITH base AS (
    SELECT r.*, CASE WHEN driver_ref IS NOT NULL AND regexp_replace(driver_ref, '^\s+|\s+$', '', 'g') <> '' THEN driver_ref WHEN regexp_matches(driver_info, '''driverId''\s*:\s*''([^'']*)''') THEN regexp_extract(driver_info, '''driverId''\s*:\s*''([^'']*)''', 1) END AS driver_id, ra.circuit_ref
    FROM (SELECT DISTINCT * FROM race_results) r LEFT JOIN races ra USING (race_id)
    WHERE r.grid IS NOT NULL AND r.position IS NOT NULL AND r.grid > 0 AND r.position > 0
      AND r.position <= 20
),
dv AS (SELECT driver_id, CAST(row_number() OVER (ORDER BY driver_id) - 1 AS INTEGER) AS e
       FROM (SELECT DISTINCT driver_id FROM base WHERE driver_id IS NOT NULL)),
cv AS (SELECT constructor_ref, CAST(row_number() OVER (ORDER BY constructor_ref) - 1 AS INTEGER) AS e
       FROM (SELECT DISTINCT constructor_ref FROM base WHERE constructor_ref IS NOT NULL)),
kv AS (SELECT circuit_ref, CAST(row_number() OVER (ORDER BY circuit_ref) - 1 AS INTEGER) AS e
       FROM (SELECT DISTINCT circuit_ref FROM base WHERE circuit_ref IS NOT NULL)),
coded AS (
    SELECT b.*, coalesce(dv.e, -1) AS driver_encoded, coalesce(cv.e, -1) AS constructor_encoded,
        coalesce(kv.e, -1) AS circuit_encoded
    FROM base b LEFT JOIN dv USING (driver_id) LEFT JOIN cv USING (constructor_ref)
    LEFT JOIN kv USING (circuit_ref)
)
SELECT race_id, season, round, driver_id, constructor_ref, circuit_ref, grid, position, points,
    driver_encoded, constructor_encoded, circuit_encoded,
    coalesce(avg(position) OVER (PARTITION BY driver_id
        ORDER BY season, round, race_id, position, constructor_ref
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 10.0) AS driver_avg_finish,
    coalesce(avg(position) OVER (PARTITION BY constructor_ref
        ORDER BY season, driver_encoded, round, race_id, position
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 10.0) AS constructor_avg_finish
FROM coded
