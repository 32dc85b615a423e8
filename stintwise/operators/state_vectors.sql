-- Per race, driver and lap running state, written for DuckDB over the raw tables.
WITH laps AS (
    SELECT DISTINCT race_id, season, round, driver_ref, lap, position, time
    FROM lap_timings
),
parsed AS (
    SELECT *, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t FROM laps
),
timed AS (
    SELECT *,
        CAST(round(CASE
            WHEN regexp_full_match(t, '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN CAST(t AS DECIMAL(30, 9))
            WHEN regexp_full_match(t, '([0-9]+):([0-9]+[.]?[0-9]*)')
                THEN CAST(regexp_extract(t, '^([0-9]+):', 1) AS DECIMAL(30, 9)) * 60
                     + CAST(regexp_extract(t, ':(.*)$', 1) AS DECIMAL(30, 9))
        END * 1000) AS BIGINT) AS ms
    FROM parsed
),
stops AS (
    SELECT DISTINCT race_id, driver_ref, lap, 1 AS pit_stop_flag
    FROM pit_stops WHERE driver_ref IS NOT NULL AND lap IS NOT NULL
),
codes AS (
    SELECT DISTINCT driver_ref, code FROM drivers WHERE code IS NOT NULL
),
sess AS (
    SELECT DISTINCT race_id, driver AS code, CAST(lap_number AS INTEGER) AS lap,
        compound AS tire_compound, tyre_life,
        CASE WHEN regexp_full_match(sector1_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)')
            THEN CAST(CAST(regexp_extract(sector1_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400
               + CAST(regexp_extract(sector1_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600
               + CAST(regexp_extract(sector1_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60
               + CAST(regexp_extract(sector1_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS sector1_time,
        CASE WHEN regexp_full_match(sector2_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)')
            THEN CAST(CAST(regexp_extract(sector2_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400
               + CAST(regexp_extract(sector2_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600
               + CAST(regexp_extract(sector2_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60
               + CAST(regexp_extract(sector2_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS sector2_time,
        CASE WHEN regexp_full_match(sector3_time, '(-?[0-9]+) days? [+-]?([0-9]+):([0-9]{1,2}):([0-9]{1,2}([.][0-9]*)?)')
            THEN CAST(CAST(regexp_extract(sector3_time, '^(-?[0-9]+) day', 1) AS DECIMAL(30, 9)) * 86400
               + CAST(regexp_extract(sector3_time, ' [+-]?([0-9]+):', 1) AS DECIMAL(30, 9)) * 3600
               + CAST(regexp_extract(sector3_time, ':([0-9]{1,2}):', 1) AS DECIMAL(30, 9)) * 60
               + CAST(regexp_extract(sector3_time, ':([0-9]{1,2}([.][0-9]*)?)$', 1) AS DECIMAL(30, 9)) AS DOUBLE) END AS sector3_time,
        track_temp, air_temp,
        coalesce(lower(trim(rainfall)) IN ('true', '1', '1.0'), false) AS wet
    FROM session_laps
    WHERE session_type = 'R' AND driver IS NOT NULL AND lap_number IS NOT NULL
      AND lap_number = floor(lap_number)
),
sess_ref AS (
    SELECT s.*, c.driver_ref FROM sess s JOIN codes c USING (code)
),
joined AS (
    SELECT l.*, coalesce(p.pit_stop_flag, 0) AS flag, s.tire_compound, s.tyre_life,
        s.sector1_time, s.sector2_time, s.sector3_time, s.track_temp, s.air_temp, s.wet
    FROM timed l
    LEFT JOIN stops p USING (race_id, driver_ref, lap)
    LEFT JOIN sess_ref s USING (race_id, driver_ref, lap)
),
cum AS (
    SELECT *,
        CASE WHEN ms IS NOT NULL THEN sum(ms) OVER (PARTITION BY race_id, driver_ref ORDER BY lap
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_ms
    FROM joined
)
SELECT race_id, season, round, driver_ref AS driver_id, lap AS lap_number, position,
    (cum_ms - min(cum_ms) OVER (PARTITION BY race_id, lap)) / 1000.0 AS gap_to_leader,
    (cum_ms - lag(cum_ms) OVER (PARTITION BY race_id, lap ORDER BY cum_ms ASC NULLS LAST, driver_ref)) / 1000.0 AS gap_to_ahead,
    tire_compound,
    CAST(coalesce(tyre_life, 0) AS INTEGER) AS tire_age_laps,
    flag AS pit_stop_flag,
    CAST(sum(flag) OVER (PARTITION BY race_id, driver_ref ORDER BY lap
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS pit_stops_count,
    110.0 * greatest(0.0, 1 - (lap - 1) / greatest(max(lap) OVER (PARTITION BY race_id, driver_ref), 1)) AS fuel_remaining_kg,
    track_temp, air_temp,
    CASE WHEN wet THEN 'wet' ELSE 'dry' END AS weather,
    ms AS last_lap_time_ms,
    CASE WHEN ms IS NOT NULL THEN min(ms) OVER (PARTITION BY race_id, driver_ref ORDER BY lap
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS best_lap_time_ms,
    sector1_time, sector2_time, sector3_time
FROM cum
