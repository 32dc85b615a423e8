-- Plans that cannot be scored, with the reason.
SELECT plan_id, race_id, driver_ref, label,
    CASE WHEN len(list_filter(stops, lambda s: s.lap IS NULL OR s.lap <= 0)) > 0
        THEN 'stop lap not positive' ELSE 'stop lap repeated' END AS reason
FROM pit_plans
WHERE len(list_filter(stops, lambda s: s.lap IS NULL OR s.lap <= 0)) > 0
   OR len(list_distinct(list_transform(stops, lambda s: s.lap))) < len(stops)
