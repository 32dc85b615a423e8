-- Rows, columns and seasons of the lap and result feature datasets (bound: "lap_table", "rf").
SELECT 'lap_features' AS dataset, count(*) AS rows, 38 AS columns,
    list_sort(list_distinct(list(season))) AS seasons
FROM lap_table
UNION ALL
SELECT 'result_features', count(*), 14, list_sort(list_distinct(list(season))) FROM rf
