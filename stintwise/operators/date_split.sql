-- Training laps split by race date at 2022-12-31 and 2023-06-30, summarised (training base bound as "tf").
WITH d AS (
    SELECT tf.*, CASE WHEN regexp_full_match(trim(r.race_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(trim(r.race_date) AS DATE) END AS race_date
    FROM tf LEFT JOIN races r USING (race_id)
),
s AS (
    SELECT *, CASE WHEN race_date IS NULL THEN NULL
        WHEN race_date <= DATE '2022-12-31' THEN 'train'
        WHEN race_date <= DATE '2023-06-30' THEN 'val' ELSE 'test' END AS split
    FROM d
)
SELECT split, count(*) AS rows, count(DISTINCT race_id) AS races, min(race_date) AS min_date,
    max(race_date) AS max_date, 100.0 * count(lap_time_ms) / count(*) AS completeness_pct,
    100.0 * count(lap_time_ms) / count(*) > 95 AS complete,
    (SELECT count(*) FROM s WHERE split IS NULL) AS undated
FROM s WHERE split IS NOT NULL GROUP BY split
