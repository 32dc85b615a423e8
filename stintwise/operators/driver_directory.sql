-- Every driver of the dimension with identity fields and career totals (career_stats bound as "career").
WITH dim AS (
    SELECT driver_ref, min(code) AS code, min(given_name) AS given_name,
        min(family_name) AS family_name, min(nationality) AS nationality
    FROM drivers WHERE driver_ref IS NOT NULL GROUP BY driver_ref
)
SELECT d.driver_ref, d.code,
    regexp_replace(d.given_name, '^\s+|\s+$', '', 'g') AS given_name,
    regexp_replace(d.family_name, '^\s+|\s+$', '', 'g') AS family_name,
    d.nationality,
    coalesce(c.races, 0) AS races, coalesce(c.wins, 0) AS wins,
    coalesce(c.podiums, 0) AS podiums, coalesce(c.points, 0.0) AS points
FROM dim d LEFT JOIN career c ON c.driver_id = d.driver_ref
