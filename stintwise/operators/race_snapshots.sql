-- Ordered driver states and conditions per race and lap (state bound as "state_vectors").
WITH s AS (
    SELECT *, max(lap_number) OVER (PARTITION BY race_id) AS total_laps,
        CASE WHEN position IS NULL OR position = 0 THEN 99 ELSE position END AS o
    FROM state_vectors
)
SELECT race_id, lap_number, max(total_laps) AS total_laps,
    list({'driver_id': driver_id, 'position': position, 'gap_to_leader': gap_to_leader,
          'gap_to_ahead': gap_to_ahead, 'tire_compound': tire_compound,
          'tire_age_laps': tire_age_laps, 'pit_stops_count': pit_stops_count}
         ORDER BY o, driver_id) AS drivers,
    arg_min(weather, driver_id) AS weather, arg_min(track_temp, driver_id) AS track_temp
FROM s GROUP BY race_id, lap_number
