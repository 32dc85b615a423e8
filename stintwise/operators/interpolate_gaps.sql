-- Speed trace with runs of at most ten missing samples filled linearly by sample position.
WITH s AS (
    SELECT race_id, session_type, driver, sample_ts, speed,
        row_number() OVER car AS rn
    FROM (SELECT DISTINCT race_id, session_type, driver, sample_ts, speed FROM car_samples)
    WINDOW car AS (PARTITION BY race_id, session_type, driver ORDER BY sample_ts)
),
n AS (
    SELECT *,
        last_value(CASE WHEN speed IS NOT NULL THEN rn END IGNORE NULLS) OVER prior AS prn,
        last_value(speed IGNORE NULLS) OVER prior AS pv,
        first_value(CASE WHEN speed IS NOT NULL THEN rn END IGNORE NULLS) OVER later AS nrn,
        first_value(speed IGNORE NULLS) OVER later AS nv
    FROM s
    WINDOW prior AS (PARTITION BY race_id, session_type, driver ORDER BY sample_ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           later AS (PARTITION BY race_id, session_type, driver ORDER BY sample_ts
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
f AS (
    SELECT *, CASE WHEN speed IS NULL AND prn IS NOT NULL AND nrn IS NOT NULL AND nrn - prn - 1 <= 10
        THEN pv + (nv - pv) * (rn - prn) / (nrn - prn) END AS fill
    FROM n
)
SELECT race_id, session_type, driver, sample_ts, speed, coalesce(speed, fill) AS speed_filled,
    speed IS NULL AND fill IS NOT NULL AS filled
FROM f
