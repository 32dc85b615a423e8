-- Driver slug and code of each result row, from the flat column or the dict text.
SELECT race_id, number, position,
    CASE WHEN driver_ref IS NOT NULL AND regexp_replace(driver_ref, '^\s+|\s+$', '', 'g') <> ''
        THEN driver_ref
        WHEN regexp_matches(driver_info, '''driverId''\s*:\s*''([^'']*)''')
        THEN regexp_extract(driver_info, '''driverId''\s*:\s*''([^'']*)''', 1) END AS driver_id,
    CASE WHEN regexp_matches(driver_info, '''code''\s*:\s*''([^'']*)''')
        THEN regexp_extract(driver_info, '''code''\s*:\s*''([^'']*)''', 1) END AS code
FROM race_results
