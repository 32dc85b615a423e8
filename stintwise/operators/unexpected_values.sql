-- Values of session laps outside the known compounds and session types, with the most frequent.
WITH v AS (
    SELECT 'compound' AS column_name, compound AS value,
        compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN') AS odd
    FROM session_laps WHERE compound IS NOT NULL
    UNION ALL
    SELECT 'session_type', session_type,
        session_type NOT IN ('R', 'Q', 'S', 'SQ', 'FP1', 'FP2', 'FP3')
    FROM session_laps WHERE session_type IS NOT NULL
), counted AS (
    SELECT column_name, value, odd, count(*) AS times FROM v GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name, odd ORDER BY times DESC, value) AS rank
    FROM counted
)
SELECT column_name, count(*) FILTER (odd) = 0 AS passed,
    coalesce(sum(times) FILTER (odd), 0)::BIGINT AS failed_rows, sum(times)::BIGINT AS total_rows,
    count(*) FILTER (odd) AS distinct_values,
    coalesce(list(value ORDER BY rank) FILTER (odd AND rank <= 5), []) AS examples
FROM ranked GROUP BY column_name
