-- Contiguous chronological shards of the races in four parts (state bound as "state_vectors").
WITH r AS (
    SELECT DISTINCT s.race_id, ra.season, s.round
    FROM state_vectors s JOIN races ra USING (race_id)
)
SELECT race_id, season, round,
    CAST(ntile(4) OVER (ORDER BY season, round, race_id) - 1 AS INTEGER) AS shard
FROM r
