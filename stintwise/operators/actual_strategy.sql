-- Logged stops per car as an ordered list of lap and compound (state bound as "state_vectors").
SELECT race_id, driver_id,
    coalesce(list_sort(list({'lap': lap_number, 'compound': coalesce(tire_compound, '')})
        FILTER (WHERE pit_stop_flag = 1)), []) AS stops
FROM state_vectors GROUP BY race_id, driver_id
