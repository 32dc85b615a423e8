-- Lap time, throttle and speed as z-scores within each regulation era (clean laps bound as "clean").
WITH e AS (
    SELECT *, CASE WHEN season < 2010 THEN 'pre-2010 (NA)' WHEN season <= 2013 THEN '2010-2013 (V8 KERS)'
        ELSE '2014+ (hybrid)' END AS era FROM clean
),
s AS (
    SELECT era, avg(lap_time) AS m1, stddev_samp(lap_time) AS s1, avg(mean_throttle) AS m2,
        stddev_samp(mean_throttle) AS s2, avg(mean_speed) AS m3, stddev_samp(mean_speed) AS s3
    FROM e GROUP BY era
)
SELECT race_id, driver, lap_number, era,
    (lap_time - m1) / CASE WHEN s1 IS NULL OR s1 = 0 THEN 1 ELSE s1 END AS lap_time_z,
    (mean_throttle - m2) / CASE WHEN s2 IS NULL OR s2 = 0 THEN 1 ELSE s2 END AS mean_throttle_z,
    (mean_speed - m3) / CASE WHEN s3 IS NULL OR s3 = 0 THEN 1 ELSE s3 END AS mean_speed_z
FROM e JOIN s USING (era)
