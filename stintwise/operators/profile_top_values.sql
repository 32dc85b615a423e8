-- The five most frequent values of every text column, with shares and distinct counts.
WITH v AS (
    SELECT 'session_laps' AS dataset, 'session_type' AS column_name, session_type AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'driver' AS column_name, driver AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'driver_number' AS column_name, driver_number AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'lap_time' AS column_name, lap_time AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'sector1_time' AS column_name, sector1_time AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'sector2_time' AS column_name, sector2_time AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'sector3_time' AS column_name, sector3_time AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'pit_in_time' AS column_name, pit_in_time AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'pit_out_time' AS column_name, pit_out_time AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'compound' AS column_name, compound AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'track_status' AS column_name, track_status AS value FROM session_laps
    UNION ALL
    SELECT 'session_laps' AS dataset, 'rainfall' AS column_name, rainfall AS value FROM session_laps
    UNION ALL
    SELECT 'car_samples' AS dataset, 'session_type' AS column_name, session_type AS value FROM car_samples
    UNION ALL
    SELECT 'car_samples' AS dataset, 'driver' AS column_name, driver AS value FROM car_samples
    UNION ALL
    SELECT 'car_samples' AS dataset, 'source' AS column_name, source AS value FROM car_samples
),
c AS (
    SELECT dataset, column_name, value, count(*) AS value_count
    FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3
),
t AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, column_name
            ORDER BY value_count DESC, CAST(value AS BLOB)) AS rank,
        count(*) OVER (PARTITION BY dataset, column_name) AS distinct_values,
        sum(value_count) OVER (PARTITION BY dataset, column_name) AS nonnull
    FROM c
)
SELECT dataset, column_name, CAST(rank AS INTEGER) AS rank, value, value_count,
    100.0 * value_count / nonnull AS share, distinct_values
FROM t WHERE rank <= 5
