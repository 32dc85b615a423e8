-- Result feature rows split by season at 2022 and 2023 (result features bound as "rf").
SELECT race_id, driver_id, season,
    CASE WHEN season <= 2022 THEN 'train' WHEN season <= 2023 THEN 'val' ELSE 'test' END AS split
FROM rf
