-- The driver dimension with all-null rows dropped, text stripped, blanks as null, repeats dropped.
WITH kept AS (
    SELECT * FROM drivers
    WHERE NOT (driver_ref IS NULL AND code IS NULL AND permanent_number IS NULL AND given_name IS NULL
        AND family_name IS NULL AND dob IS NULL AND nationality IS NULL AND url IS NULL)
)
SELECT DISTINCT
    nullif(regexp_replace(driver_ref, '^\s+|\s+$', '', 'g'), '') AS driver_ref,
    nullif(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') AS code,
    permanent_number,
    nullif(regexp_replace(given_name, '^\s+|\s+$', '', 'g'), '') AS given_name,
    nullif(regexp_replace(family_name, '^\s+|\s+$', '', 'g'), '') AS family_name,
    nullif(regexp_replace(dob, '^\s+|\s+$', '', 'g'), '') AS dob,
    nullif(regexp_replace(nationality, '^\s+|\s+$', '', 'g'), '') AS nationality,
    nullif(regexp_replace(url, '^\s+|\s+$', '', 'g'), '') AS url
FROM kept
