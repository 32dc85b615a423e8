-- Weighted training laps with wet laps repeated five times (clean laps bound as "clean").
SELECT race_id, driver, lap_number, CAST(unnest(generate_series(1,
        CASE WHEN upper(compound) IN ('INTERMEDIATE', 'INTER', 'WET') THEN 5 ELSE 1 END)) AS INTEGER) AS copy,
    season, compound, CASE WHEN season < 2014 THEN 3.0 ELSE 1.0 END AS weight
FROM clean WHERE season >= 1996
