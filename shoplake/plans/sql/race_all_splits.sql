-- All splits of each race, in participant order.
SELECT race_id, flatten(list_filter(list_transform(participants, lambda p: p.splits), lambda s: s IS NOT NULL)) AS all_splits
FROM race_results WHERE participants IS NOT NULL
