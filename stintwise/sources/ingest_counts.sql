-- Landed records and distinct races per season and dataset.
SELECT season, 'results' AS dataset, count(*) AS records, count(DISTINCT race_id) AS races
FROM race_results GROUP BY season
UNION ALL
SELECT season, 'laps', count(*), count(DISTINCT race_id) FROM lap_timings GROUP BY season
UNION ALL
SELECT season, 'pit_stops', count(*), count(DISTINCT race_id) FROM pit_stops GROUP BY season
