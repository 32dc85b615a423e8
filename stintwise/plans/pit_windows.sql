-- Recommended pit window and next compound per car at its last lap (state bound as "state_vectors").
WITH last AS (
    SELECT race_id, driver_id, lap_number AS lap, tire_compound AS comp, tire_age_laps AS age0,
        pit_stops_count AS pits0
    FROM state_vectors
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap_number DESC) = 1
),
totals AS (SELECT race_id, max(lap_number) AS total FROM state_vectors GROUP BY race_id),
c AS (
    SELECT l.*, t.total,
        CASE WHEN comp IS NULL OR upper(comp) = '' THEN 'MEDIUM' ELSE upper(comp) END AS c,
        coalesce(age0, 0) AS age, coalesce(pits0, 0) AS pits
    FROM last l JOIN totals t USING (race_id)
),
w AS (
    SELECT *,
        greatest(0, CASE c WHEN 'SOFT' THEN 20 WHEN 'MEDIUM' THEN 30 WHEN 'HARD' THEN 45
            WHEN 'INTER' THEN 25 WHEN 'INTERMEDIATE' THEN 25 WHEN 'WET' THEN 20 ELSE 30 END - age) AS rem
    FROM c
),
s AS (
    SELECT *, greatest(lap + 1, lap + CAST(floor(0.85 * rem) AS INTEGER)) AS ws FROM w
)
SELECT race_id, driver_id, CAST(lap AS INTEGER) AS state_lap, c AS current_compound,
    CAST(age AS INTEGER) AS current_tire_age, CAST(ws AS INTEGER) AS window_start,
    CAST(greatest(ws + 2, least(total - 5, lap + CAST(floor(1.10 * rem) AS INTEGER))) AS INTEGER)
        AS window_end,
    CASE WHEN pits = 0 AND total - lap > 30 THEN CASE WHEN c = 'SOFT' THEN 'MEDIUM' ELSE 'HARD' END
        WHEN total - lap <= 15 THEN 'SOFT'
        WHEN pits >= 1 THEN 'HARD' ELSE 'MEDIUM' END AS recommended_compound
FROM s
