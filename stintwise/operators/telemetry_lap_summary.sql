-- Per car, session and lap telemetry statistics over distinct samples.
SELECT race_id, session_type, driver, lap_number,
    count(*) AS samples,
    avg(throttle) AS mean_throttle, stddev_samp(throttle) AS std_throttle,
    avg(CAST(brake AS INTEGER)) AS mean_brake, stddev_samp(CAST(brake AS INTEGER)) AS std_brake,
    avg(speed) AS mean_speed, max(speed) AS max_speed,
    CAST(count(*) FILTER (WHERE brake) AS BIGINT) AS brake_count,
    avg(drs) AS mean_drs
FROM (SELECT DISTINCT * FROM car_samples)
WHERE lap_number IS NOT NULL
GROUP BY race_id, session_type, driver, lap_number
