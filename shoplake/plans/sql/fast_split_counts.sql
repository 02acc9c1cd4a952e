-- Splits under 25 seconds per race, and the sentence reporting it.
WITH c AS (
  SELECT race_id,
         CAST(len(list_filter(flatten(list_filter(list_transform(coalesce(participants, []), lambda p: p.splits),
                                                  lambda s: s IS NOT NULL)), lambda x: x < 25)) AS BIGINT) AS fast_splits
  FROM race_results)
SELECT race_id, fast_splits, 'Count Of < 25 is ' || CAST(fast_splits AS VARCHAR) AS report FROM c
