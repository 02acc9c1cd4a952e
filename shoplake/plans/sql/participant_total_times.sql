-- Sum of splits per race and runner name.
WITH p AS (SELECT race_id, race, unnest(participants) AS p FROM race_results),
s AS (SELECT race_id, race, p.name AS name, unnest(p.splits) AS split FROM p)
SELECT race_id, race, name, sum(split) AS total FROM s GROUP BY race_id, race, name
