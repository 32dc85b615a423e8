-- One-stop plans at the middle of each car's pit window (windows bound as "windows").
SELECT CAST(row_number() OVER (ORDER BY race_id, driver_id) AS BIGINT) AS plan_id, race_id,
    driver_id AS driver_ref, 'backtest' AS label,
    [{'lap': CAST(floor((window_start + window_end) / 2) AS INTEGER),
      'compound': recommended_compound}] AS stops
FROM windows
