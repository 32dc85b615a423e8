-- Every per-lap feature column over the clean laps (clean_laps bound as "clean").
WITH w1 AS (
    SELECT *,
        greatest(least(coalesce(lap_time - lag(lap_time) OVER car, 0), 5), -5) AS lap_time_delta,
        coalesce(stint - lag(stint) OVER car, 0) AS stint_change,
        sum(lap_time) OVER (PARTITION BY race_id, driver ORDER BY lap_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_time,
        max(lap_number) OVER (PARTITION BY race_id) AS total_laps
    FROM clean
    WINDOW car AS (PARTITION BY race_id, driver ORDER BY lap_number)
),
w2 AS (
    SELECT *,
        avg(lap_time_delta) OVER (PARTITION BY race_id, driver ORDER BY lap_number
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS deg_rate_roll3,
        total_laps - lap_number AS laps_remaining,
        greatest(0.0, 1 - (lap_number - 1) / total_laps) AS fuel_load_pct,
        CASE WHEN stint_change > 0 THEN 1 ELSE 0 END AS is_pit_lap,
        CAST(row_number() OVER (PARTITION BY race_id, lap_number ORDER BY cum_time, driver)
            AS INTEGER) AS position
    FROM w1
),
w3 AS (
    SELECT *,
        coalesce(min(CASE WHEN is_pit_lap = 1 THEN lap_number END) OVER (
            PARTITION BY race_id, driver ORDER BY lap_number
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - lap_number,
            laps_remaining) AS laps_to_pit,
        lead(position) OVER (PARTITION BY race_id, driver ORDER BY lap_number) AS next_position,
        lead(position, 5) OVER (PARTITION BY race_id, driver ORDER BY lap_number) AS position_5_later,
        CASE WHEN row_number() OVER by_name = 1 THEN 0.0
            ELSE tyre_life - lag(tyre_life) OVER by_name END AS tyre_delta,
        CASE WHEN row_number() OVER by_name = 1 THEN 0.0
            ELSE mean_speed - lag(mean_speed) OVER by_name END AS speed_delta,
        CASE WHEN row_number() OVER by_name = 1 THEN 1.0
            ELSE lap_time - lag(lap_time) OVER by_name END AS raw_gap,
        median(lap_time) OVER (PARTITION BY race_id, lap_number) AS lap_med,
        median(lap_time) OVER (PARTITION BY race_id) AS race_med
    FROM w2
    WINDOW by_name AS (PARTITION BY race_id, lap_number ORDER BY driver)
)
SELECT *, position - next_position AS position_change,
    CAST(CASE WHEN position - next_position >= 1 THEN 1 ELSE 0 END AS INTEGER) AS overtake_success,
    greatest(least(raw_gap, 5), -5) AS gap_ahead,
    CAST(CASE WHEN lap_med > 1.2 * race_med THEN 1 ELSE 0 END AS INTEGER) AS is_sc_lap,
    position - position_5_later AS sc_position_change,
    CAST(CASE WHEN stint_change > 0 AND lap_med > 1.2 * race_med THEN 1 ELSE 0 END AS INTEGER)
        AS pitted_under_sc
FROM w3
