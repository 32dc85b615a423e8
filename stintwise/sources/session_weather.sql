-- Race-session weather samples from 2018 on, stamped with season and round.
SELECT w.race_id, r.season, r.round, w.session_type, w.time_s, w.air_temp, w.humidity,
    w.pressure, w.rainfall, w.track_temp, w.wind_direction, w.wind_speed
FROM weather_samples w JOIN races r USING (race_id)
WHERE w.session_type = 'R' AND r.season >= 2018
