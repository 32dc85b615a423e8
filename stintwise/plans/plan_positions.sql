-- Predicted total and position of each plan (plan lap costs bound as "plan_laps", state as "state_vectors").
WITH totals AS (
    SELECT plan_id, race_id, driver_id, sum(lap_ms) AS plan_total_ms
    FROM plan_laps GROUP BY 1, 2, 3
),
cars AS (
    SELECT race_id, driver_id, CAST(sum(coalesce(last_lap_time_ms, 0)) AS DOUBLE) AS total
    FROM state_vectors GROUP BY 1, 2
)
SELECT p.plan_id, p.race_id, p.driver_id, p.plan_total_ms,
    round(p.plan_total_ms / 1000.0, 3) AS predicted_total_s,
    CAST(1 + count(c.driver_id) FILTER (WHERE c.total < p.plan_total_ms
        OR (c.total = p.plan_total_ms AND c.driver_id < p.driver_id)) AS INTEGER)
        AS predicted_position
FROM totals p LEFT JOIN cars c ON c.race_id = p.race_id AND c.driver_id <> p.driver_id
GROUP BY p.plan_id, p.race_id, p.driver_id, p.plan_total_ms
