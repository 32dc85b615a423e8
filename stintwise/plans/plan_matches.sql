-- Per accepted plan: stops near an actual stop, and same-ordinal compound matches (state bound as "state_vectors").
WITH plans AS (
    SELECT plan_id, race_id, driver_ref AS driver_id, list_sort(stops) AS stops
    FROM pit_plans
    WHERE stops IS NOT NULL
      AND len(list_filter(stops, lambda s: s.lap IS NULL OR s.lap <= 0)) = 0
      AND len(list_distinct(list_transform(stops, lambda s: s.lap))) = len(stops)
),
actual AS (
    SELECT race_id, driver_id,
        coalesce(list_sort(list({'lap': lap_number, 'compound': coalesce(tire_compound, '')})
            FILTER (WHERE pit_stop_flag = 1)), []) AS stops
    FROM state_vectors GROUP BY 1, 2
),
j AS (
    SELECT p.plan_id, p.stops, coalesce(a.stops, []) AS actual
    FROM plans p LEFT JOIN actual a USING (race_id, driver_id)
)
SELECT plan_id, CAST(len(stops) AS INTEGER) AS predicted,
    CAST(len(list_filter(stops, lambda p: len(list_filter(actual, lambda a: abs(p.lap - a.lap) <= 2)) > 0))
        AS INTEGER) AS matches,
    CAST(least(len(stops), len(actual)) AS INTEGER) AS compared,
    CAST(len(list_filter(range(1, least(len(stops), len(actual)) + 1), lambda i:
        coalesce(upper(stops[i].compound) = upper(actual[i].compound)
            AND upper(stops[i].compound) <> '' AND upper(actual[i].compound) <> '', false)))
        AS INTEGER) AS compound_matches
FROM j
