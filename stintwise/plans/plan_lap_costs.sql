-- Simulated lap-by-lap cost of each accepted plan (state bound as "state_vectors").
WITH plans AS (
    SELECT plan_id, race_id, driver_ref AS driver_id, list_sort(stops) AS stops
    FROM pit_plans
    WHERE stops IS NOT NULL
      AND len(list_filter(stops, lambda s: s.lap IS NULL OR s.lap <= 0)) = 0
      AND len(list_distinct(list_transform(stops, lambda s: s.lap))) = len(stops)
),
timed AS (
    SELECT race_id, driver_id, max(lap_number) AS t, avg(last_lap_time_ms) AS mean_ms
    FROM state_vectors WHERE lap_number > 0 AND last_lap_time_ms > 0
    GROUP BY race_id, driver_id
),
laps AS (
    SELECT p.plan_id, p.race_id, p.driver_id, p.stops, t.mean_ms,
        CAST(unnest(generate_series(1, t.t)) AS INTEGER) AS lap_number
    FROM plans p JOIN timed t USING (race_id, driver_id)
),
rec AS (
    SELECT race_id, driver_id, lap_number, last_lap_time_ms AS rec
    FROM state_vectors WHERE last_lap_time_ms > 0
),
c AS (
    SELECT l.*, r.rec,
        list_filter(l.stops, lambda s: s.lap <= l.lap_number) AS done
    FROM laps l LEFT JOIN rec r USING (race_id, driver_id, lap_number)
),
d AS (
    SELECT plan_id, race_id, driver_id, lap_number,
        CASE WHEN len(done) = 0 THEN 'SOFT' ELSE upper(done[-1].compound) END AS compound,
        CAST(lap_number - coalesce(stops[-1].lap, 1) + 1 AS INTEGER) AS tire_age,
        coalesce(CAST(rec AS DOUBLE), mean_ms) AS base_ms,
        list_contains(list_transform(stops, lambda s: s.lap), lap_number) AS is_stop
    FROM c
)
SELECT plan_id, race_id, driver_id, lap_number, compound, tire_age, base_ms,
    CAST(base_ms
        + CASE compound WHEN 'SOFT' THEN 0 WHEN 'MEDIUM' THEN 400 WHEN 'HARD' THEN 800
            WHEN 'INTER' THEN 1500 WHEN 'INTERMEDIATE' THEN 1500 WHEN 'WET' THEN 2500 ELSE 0 END
        + CASE compound WHEN 'SOFT' THEN 80 WHEN 'MEDIUM' THEN 50 WHEN 'HARD' THEN 30
            WHEN 'INTER' THEN 60 WHEN 'INTERMEDIATE' THEN 60 WHEN 'WET' THEN 40 ELSE 50 END
          * greatest(0, tire_age - 1)
        + CASE WHEN is_stop THEN 25000 ELSE 0 END AS DOUBLE) AS lap_ms
FROM d
