-- Each runner's splits as text with NULL markers, and the number of laps.
WITH p AS (SELECT race_id, generate_subscripts(participants, 1) AS participant_pos, unnest(participants) AS p
           FROM race_results)
SELECT race_id, CAST(participant_pos AS INT) AS participant_pos, p.name AS name,
       array_to_string(list_transform(p.splits, lambda s: coalesce(CAST(s AS VARCHAR), 'NULL')), ', ') AS splits_text,
       CAST(len(p.splits) AS INT) AS split_count
FROM p
