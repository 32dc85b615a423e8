-- Backtest report of the one-stop plans (bound: "positions", "pit_plans", "state_vectors").
WITH last_pos AS (
    SELECT race_id, driver_id, CAST(coalesce(position, 0) AS INTEGER) AS final_position
    FROM state_vectors
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_number DESC) = 1
),
actual AS (
    SELECT race_id, driver_id,
        coalesce(list_sort(list({'lap': lap_number, 'compound': coalesce(tire_compound, '')})
            FILTER (WHERE pit_stop_flag = 1)), []) AS stops
    FROM state_vectors GROUP BY 1, 2
),
cars AS (
    SELECT p.race_id, p.driver_id, p.predicted_position - l.final_position AS position_delta,
        pp.stops, coalesce(a.stops, []) AS actual
    FROM positions p JOIN pit_plans pp ON pp.plan_id = p.plan_id
    LEFT JOIN last_pos l ON l.race_id = p.race_id AND l.driver_id = p.driver_id
    LEFT JOIN actual a ON a.race_id = p.race_id AND a.driver_id = p.driver_id
),
m AS (
    SELECT *, len(stops) AS predicted,
        len(list_filter(stops, lambda p: len(list_filter(actual, lambda a: abs(p.lap - a.lap) <= 2)) > 0))
            AS matches,
        least(len(stops), len(actual)) AS compared,
        len(list_filter(range(1, least(len(stops), len(actual)) + 1), lambda i:
            coalesce(upper(stops[i].compound) = upper(actual[i].compound)
                AND upper(stops[i].compound) <> '' AND upper(actual[i].compound) <> '', false)))
            AS cmatches
    FROM cars
)
SELECT count(DISTINCT race_id) AS races, count(*) AS driver_races,
    coalesce(round(avg(position_delta), 3), 0.0) AS mean_position_delta,
    coalesce(round(avg(abs(position_delta)), 3), 0.0) AS mae_position,
    CAST(coalesce(round(sum(matches) / nullif(sum(predicted), 0), 4), 0.0) AS DOUBLE)
        AS pit_timing_accuracy,
    CAST(coalesce(round(sum(cmatches) / nullif(sum(compared), 0), 4), 0.0) AS DOUBLE)
        AS compound_accuracy
FROM m
