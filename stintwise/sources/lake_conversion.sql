-- Session laps with the six duration text columns in seconds (all of them hold timedelta text).
SELECT
    race_id,
    season,
    round,
    session_type,
    driver,
    driver_number,
    lap_number,
    CASE WHEN regexp_full_match(lap_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(lap_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(lap_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(lap_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS lap_time,
    CASE WHEN regexp_full_match(sector1_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(sector1_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(sector1_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(sector1_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(sector1_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS sector1_time,
    CASE WHEN regexp_full_match(sector2_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(sector2_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(sector2_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(sector2_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(sector2_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS sector2_time,
    CASE WHEN regexp_full_match(sector3_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(sector3_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(sector3_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(sector3_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(sector3_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS sector3_time,
    CASE WHEN regexp_full_match(pit_in_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(pit_in_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(pit_in_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(pit_in_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(pit_in_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS pit_in_time,
    CASE WHEN regexp_full_match(pit_out_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)') THEN CAST(CAST(regexp_extract(pit_out_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400 + CAST(regexp_extract(pit_out_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600 + CAST(regexp_extract(pit_out_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60 + CAST(regexp_extract(pit_out_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS pit_out_time,
    compound,
    tyre_life,
    stint,
    fresh_tyre,
    track_status,
    is_accurate,
    position,
    track_temp,
    air_temp,
    rainfall
FROM session_laps
