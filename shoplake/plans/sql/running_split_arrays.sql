-- For each runner's split, the runner's split texts at or below it, as a sentence.
WITH p AS (SELECT race_id, generate_subscripts(participants, 1) AS participant_pos, unnest(participants) AS p
           FROM race_results),
s AS (SELECT race_id, participant_pos, generate_subscripts(p.splits, 1) AS lap, unnest(p.splits) AS split FROM p),
x AS (SELECT race_id, participant_pos, lap, CAST(split AS VARCHAR) AS x FROM s WHERE split IS NOT NULL)
SELECT race_id, CAST(participant_pos AS INT) AS participant_pos, CAST(lap AS INT) AS lap,
       'Less Than Equal To ' || x || ' => [' ||
       array_to_string(list_transform(list(x) OVER (PARTITION BY race_id, participant_pos ORDER BY x
                                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                                      lambda e: '"' || e || '"'), ', ') || ']' AS running
FROM x
