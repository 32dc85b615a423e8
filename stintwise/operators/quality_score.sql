-- Completeness, validity and uniqueness percentages of the telemetry table and the grade.
WITH c AS (
    SELECT count(*) AS rows,
        (count(*) FILTER (WHERE race_id IS NULL) + count(*) FILTER (WHERE season IS NULL)
         + count(*) FILTER (WHERE round IS NULL) + count(*) FILTER (WHERE session_type IS NULL)
         + count(*) FILTER (WHERE driver IS NULL) + count(*) FILTER (WHERE lap_number IS NULL)
         + count(*) FILTER (WHERE sample_ts IS NULL) + count(*) FILTER (WHERE received_at IS NULL)
         + count(*) FILTER (WHERE time_s IS NULL) + count(*) FILTER (WHERE rpm IS NULL)
         + count(*) FILTER (WHERE speed IS NULL) + count(*) FILTER (WHERE n_gear IS NULL)
         + count(*) FILTER (WHERE throttle IS NULL) + count(*) FILTER (WHERE brake IS NULL)
         + count(*) FILTER (WHERE drs IS NULL) + count(*) FILTER (WHERE distance IS NULL)
         + count(*) FILTER (WHERE x IS NULL) + count(*) FILTER (WHERE y IS NULL)
         + count(*) FILTER (WHERE z IS NULL) + count(*) FILTER (WHERE source IS NULL)) AS nulls,
        (count(*) FILTER (WHERE speed < 0 OR speed > 400)
         + count(*) FILTER (WHERE throttle < 0 OR throttle > 100)
         + count(*) FILTER (WHERE n_gear < 0 OR n_gear > 8)
         + count(*) FILTER (WHERE rpm < 0 OR rpm > 20000)) AS bad,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM car_samples)) AS distinct_rows
    FROM car_samples
),
p AS (
    SELECT rows,
        round_even(100.0 * nulls / (rows * 20), 2) AS null_pct,
        round_even(100.0 * bad / (rows * 4), 2) AS out_of_range_pct,
        round_even(100.0 * (rows - distinct_rows) / rows, 2) AS duplicate_pct
    FROM c
)
SELECT rows, null_pct, out_of_range_pct, duplicate_pct,
    (300.0 - null_pct - out_of_range_pct - duplicate_pct) / 3.0 AS score,
    CASE WHEN (300.0 - null_pct - out_of_range_pct - duplicate_pct) / 3.0 >= 90 THEN 'high'
        WHEN (300.0 - null_pct - out_of_range_pct - duplicate_pct) / 3.0 >= 70 THEN 'medium'
        WHEN (300.0 - null_pct - out_of_range_pct - duplicate_pct) / 3.0 >= 50 THEN 'low'
        ELSE 'invalid' END AS level
FROM p
