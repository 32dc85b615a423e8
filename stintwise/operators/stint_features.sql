-- Tyre age within each stint, time lost against its first lap, and fuel left at 1.8 kg per lap.
WITH b AS (
    SELECT race_id, driver, lap_number, stint, CASE WHEN regexp_full_match(lap_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(lap_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(lap_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS lap_time
    FROM (SELECT DISTINCT * FROM session_laps
          WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL AND stint IS NOT NULL)
)
SELECT race_id, driver, lap_number, stint,
    CAST(row_number() OVER st AS INTEGER) AS tire_age,
    lap_time - first_value(lap_time) OVER st AS time_lost,
    110.0 - lap_number * 1.8 AS fuel_remaining
FROM b
WINDOW st AS (PARTITION BY race_id, driver, stint ORDER BY lap_number, lap_time ASC NULLS LAST)
