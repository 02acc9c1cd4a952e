-- One row per split, with participant position and lap.
WITH p AS (SELECT race_id, race, generate_subscripts(participants, 1) AS participant_pos,
                  unnest(participants) AS p FROM race_results)
SELECT race_id, race, CAST(participant_pos AS INT) AS participant_pos, p.name AS name,
       CAST(generate_subscripts(p.splits, 1) AS INT) AS lap, unnest(p.splits) AS split
FROM p
