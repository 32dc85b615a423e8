-- The latest season held out for evaluation (training features bound as "tf").
SELECT race_id, driver_id, lap_number, year,
    CASE WHEN year = (SELECT max(year) FROM tf) THEN 'eval' ELSE 'train' END AS split
FROM tf
