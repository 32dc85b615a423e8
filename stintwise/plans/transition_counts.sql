-- Transitions per race of 2018-2024, 0 for races without data (transitions bound as "tr").
SELECT r.race_id, coalesce(c.n, 0) AS transitions
FROM (SELECT DISTINCT race_id FROM races WHERE season BETWEEN 2018 AND 2024) r
LEFT JOIN (SELECT race_id, count(*) AS n FROM tr GROUP BY race_id) c USING (race_id)
