-- Race keys built from season and round and parsed back.
WITH k AS (
    SELECT race_id, season, round, CAST(season AS VARCHAR) || '_' || CAST(round AS VARCHAR) AS race_key
    FROM races
), p AS (
    SELECT *, string_split(race_key, '_') AS parts FROM k
)
SELECT race_id, season, round, race_key,
    CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
        THEN CAST(parts[1] AS INTEGER) END AS parsed_season,
    CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
        THEN CAST(parts[2] AS INTEGER) END AS parsed_round
FROM p
