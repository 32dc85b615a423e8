-- Lap-time text of every lap timing row parsed to integer milliseconds.
WITH t AS (
    SELECT race_id, driver_ref, lap, position, time AS time_text,
        regexp_replace(time, '^\s+|\s+$', '', 'g') AS s
    FROM lap_timings
)
SELECT race_id, driver_ref, lap, position, time_text,
    CAST(round(CASE
        WHEN regexp_full_match(s, '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(s AS DECIMAL(30, 9))
        WHEN regexp_full_match(s, '([0-9]+):([0-9]+[.]?[0-9]*)')
            THEN CAST(regexp_extract(s, '^([0-9]+):', 1) AS DECIMAL(30, 9)) * 60
                 + CAST(regexp_extract(s, ':(.*)$', 1) AS DECIMAL(30, 9))
    END * 1000) AS BIGINT) AS lap_time_ms
FROM t
