-- Type, completeness, nulls and numeric summaries of every session-lap and telemetry column.
WITH p(dataset, column_name, dtype, rows, nulls, min_value, max_value, mean_value, std_value,
       median_value) AS (
    SELECT 'session_laps', 'race_id', 'bigint', count(*), count(*) - count(race_id), CAST(min(race_id) AS DOUBLE), CAST(max(race_id) AS DOUBLE), avg(race_id), stddev_samp(race_id), quantile_cont(race_id, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'season', 'int', count(*), count(*) - count(season), CAST(min(season) AS DOUBLE), CAST(max(season) AS DOUBLE), avg(season), stddev_samp(season), quantile_cont(season, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'round', 'int', count(*), count(*) - count(round), CAST(min(round) AS DOUBLE), CAST(max(round) AS DOUBLE), avg(round), stddev_samp(round), quantile_cont(round, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'session_type', 'string', count(*), count(*) - count(session_type), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'driver', 'string', count(*), count(*) - count(driver), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'driver_number', 'string', count(*), count(*) - count(driver_number), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'lap_number', 'double', count(*), count(*) - count(lap_number), CAST(min(lap_number) AS DOUBLE), CAST(max(lap_number) AS DOUBLE), avg(lap_number), stddev_samp(lap_number), quantile_cont(lap_number, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'lap_time', 'string', count(*), count(*) - count(lap_time), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'sector1_time', 'string', count(*), count(*) - count(sector1_time), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'sector2_time', 'string', count(*), count(*) - count(sector2_time), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'sector3_time', 'string', count(*), count(*) - count(sector3_time), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'pit_in_time', 'string', count(*), count(*) - count(pit_in_time), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'pit_out_time', 'string', count(*), count(*) - count(pit_out_time), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'compound', 'string', count(*), count(*) - count(compound), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'tyre_life', 'double', count(*), count(*) - count(tyre_life), CAST(min(tyre_life) AS DOUBLE), CAST(max(tyre_life) AS DOUBLE), avg(tyre_life), stddev_samp(tyre_life), quantile_cont(tyre_life, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'stint', 'double', count(*), count(*) - count(stint), CAST(min(stint) AS DOUBLE), CAST(max(stint) AS DOUBLE), avg(stint), stddev_samp(stint), quantile_cont(stint, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'fresh_tyre', 'boolean', count(*), count(*) - count(fresh_tyre), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'track_status', 'string', count(*), count(*) - count(track_status), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'is_accurate', 'boolean', count(*), count(*) - count(is_accurate), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'position', 'double', count(*), count(*) - count(position), CAST(min(position) AS DOUBLE), CAST(max(position) AS DOUBLE), avg(position), stddev_samp(position), quantile_cont(position, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'track_temp', 'double', count(*), count(*) - count(track_temp), CAST(min(track_temp) AS DOUBLE), CAST(max(track_temp) AS DOUBLE), avg(track_temp), stddev_samp(track_temp), quantile_cont(track_temp, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'air_temp', 'double', count(*), count(*) - count(air_temp), CAST(min(air_temp) AS DOUBLE), CAST(max(air_temp) AS DOUBLE), avg(air_temp), stddev_samp(air_temp), quantile_cont(air_temp, 0.5) FROM session_laps
    UNION ALL
    SELECT 'session_laps', 'rainfall', 'string', count(*), count(*) - count(rainfall), NULL, NULL, NULL, NULL, NULL FROM session_laps
    UNION ALL
    SELECT 'car_samples', 'race_id', 'bigint', count(*), count(*) - count(race_id), CAST(min(race_id) AS DOUBLE), CAST(max(race_id) AS DOUBLE), avg(race_id), stddev_samp(race_id), quantile_cont(race_id, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'season', 'int', count(*), count(*) - count(season), CAST(min(season) AS DOUBLE), CAST(max(season) AS DOUBLE), avg(season), stddev_samp(season), quantile_cont(season, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'round', 'int', count(*), count(*) - count(round), CAST(min(round) AS DOUBLE), CAST(max(round) AS DOUBLE), avg(round), stddev_samp(round), quantile_cont(round, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'session_type', 'string', count(*), count(*) - count(session_type), NULL, NULL, NULL, NULL, NULL FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'driver', 'string', count(*), count(*) - count(driver), NULL, NULL, NULL, NULL, NULL FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'lap_number', 'int', count(*), count(*) - count(lap_number), CAST(min(lap_number) AS DOUBLE), CAST(max(lap_number) AS DOUBLE), avg(lap_number), stddev_samp(lap_number), quantile_cont(lap_number, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'sample_ts', 'timestamp', count(*), count(*) - count(sample_ts), NULL, NULL, NULL, NULL, NULL FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'received_at', 'timestamp', count(*), count(*) - count(received_at), NULL, NULL, NULL, NULL, NULL FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'time_s', 'double', count(*), count(*) - count(time_s), CAST(min(time_s) AS DOUBLE), CAST(max(time_s) AS DOUBLE), avg(time_s), stddev_samp(time_s), quantile_cont(time_s, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'rpm', 'int', count(*), count(*) - count(rpm), CAST(min(rpm) AS DOUBLE), CAST(max(rpm) AS DOUBLE), avg(rpm), stddev_samp(rpm), quantile_cont(rpm, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'speed', 'double', count(*), count(*) - count(speed), CAST(min(speed) AS DOUBLE), CAST(max(speed) AS DOUBLE), avg(speed), stddev_samp(speed), quantile_cont(speed, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'n_gear', 'int', count(*), count(*) - count(n_gear), CAST(min(n_gear) AS DOUBLE), CAST(max(n_gear) AS DOUBLE), avg(n_gear), stddev_samp(n_gear), quantile_cont(n_gear, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'throttle', 'double', count(*), count(*) - count(throttle), CAST(min(throttle) AS DOUBLE), CAST(max(throttle) AS DOUBLE), avg(throttle), stddev_samp(throttle), quantile_cont(throttle, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'brake', 'boolean', count(*), count(*) - count(brake), NULL, NULL, NULL, NULL, NULL FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'drs', 'int', count(*), count(*) - count(drs), CAST(min(drs) AS DOUBLE), CAST(max(drs) AS DOUBLE), avg(drs), stddev_samp(drs), quantile_cont(drs, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'distance', 'double', count(*), count(*) - count(distance), CAST(min(distance) AS DOUBLE), CAST(max(distance) AS DOUBLE), avg(distance), stddev_samp(distance), quantile_cont(distance, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'x', 'double', count(*), count(*) - count(x), CAST(min(x) AS DOUBLE), CAST(max(x) AS DOUBLE), avg(x), stddev_samp(x), quantile_cont(x, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'y', 'double', count(*), count(*) - count(y), CAST(min(y) AS DOUBLE), CAST(max(y) AS DOUBLE), avg(y), stddev_samp(y), quantile_cont(y, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'z', 'double', count(*), count(*) - count(z), CAST(min(z) AS DOUBLE), CAST(max(z) AS DOUBLE), avg(z), stddev_samp(z), quantile_cont(z, 0.5) FROM car_samples
    UNION ALL
    SELECT 'car_samples', 'source', 'string', count(*), count(*) - count(source), NULL, NULL, NULL, NULL, NULL FROM car_samples
)
SELECT dataset, column_name, dtype, rows, nulls, 100.0 * (rows - nulls) / rows AS completeness,
    CAST(min_value AS DOUBLE) AS min_value, CAST(max_value AS DOUBLE) AS max_value,
    CAST(mean_value AS DOUBLE) AS mean_value, CAST(std_value AS DOUBLE) AS std_value,
    CAST(median_value AS DOUBLE) AS median_value
FROM p
