-- Races with lap data, named where known, numbered in calendar order.
WITH l AS (
    SELECT race_id, min(season) AS season, min(round) AS round FROM lap_timings GROUP BY race_id
)
SELECT l.race_id, l.season, l.round,
    regexp_replace(r.race_name, '^\s+|\s+$', '', 'g') AS race_name, r.circuit_ref,
    CAST(row_number() OVER (ORDER BY l.season, l.round, l.race_id) AS INTEGER) AS ordinal
FROM l LEFT JOIN races r USING (race_id)
