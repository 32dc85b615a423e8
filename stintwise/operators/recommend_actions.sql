-- Rule-based recommendation for every state row (state bound as "state_vectors").
SELECT race_id, driver_id, lap_number,
    CASE WHEN lap_number < 30 THEN 'CONTINUE' ELSE 'PIT_SOON' END AS action,
    CASE WHEN lap_number < 30 THEN 30 END AS window_start,
    CASE WHEN lap_number < 30 THEN 35 END AS window_end,
    CASE WHEN tire_compound = 'MEDIUM' THEN 'HARD' ELSE 'SOFT' END AS target_compound,
    'BALANCED' AS driving_mode, CAST(52.5 AS DOUBLE) AS brake_bias,
    CAST(0.87 AS DOUBLE) AS confidence,
    'rule_based_fallback' AS source
FROM state_vectors
