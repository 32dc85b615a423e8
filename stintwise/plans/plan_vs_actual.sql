-- Each plan's predicted result against what the car did (positions bound as "positions", state as "state_vectors").
WITH totals AS (
    SELECT race_id, driver_id, CAST(sum(coalesce(last_lap_time_ms, 0)) AS BIGINT) AS total_ms,
        CAST(coalesce(arg_max(position, lap_number), 0) AS INTEGER) AS final_position
    FROM (SELECT race_id, driver_id, lap_number, last_lap_time_ms,
              coalesce(position, NULL) AS position FROM state_vectors)
    GROUP BY 1, 2
),
last_pos AS (
    SELECT race_id, driver_id, CAST(coalesce(position, 0) AS INTEGER) AS final_position
    FROM state_vectors
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_number DESC) = 1
),
actual AS (
    SELECT race_id, driver_id,
        coalesce(list_sort(list({'lap': lap_number, 'compound': coalesce(tire_compound, '')})
            FILTER (WHERE pit_stop_flag = 1)), []) AS stops
    FROM state_vectors GROUP BY 1, 2
)
SELECT p.plan_id, p.race_id, p.driver_id, l.final_position AS actual_position,
    p.predicted_position, CAST(l.final_position - p.predicted_position AS INTEGER) AS position_delta,
    round(t.total_ms / 1000.0, 3) AS actual_total_s, p.predicted_total_s,
    round(round(t.total_ms / 1000.0, 3) - p.predicted_total_s, 3) AS time_delta_s,
    list_sort(pp.stops) AS plan_stops, a.stops AS actual_stops
FROM positions p
LEFT JOIN totals t USING (race_id, driver_id)
LEFT JOIN last_pos l USING (race_id, driver_id)
LEFT JOIN actual a USING (race_id, driver_id)
LEFT JOIN pit_plans pp USING (plan_id)
