-- Per valid document: participants as JSON texts, their names, their splits as JSON text, and all splits.
WITH d AS (
  SELECT doc_id,
         CASE WHEN json_valid(json) AND json_type(json, '$.participants') = 'ARRAY'
              THEN list_transform(json_extract(json, '$.participants[*]'), lambda e: CAST(e AS VARCHAR)) END AS p
  FROM race_json),
x AS (
  SELECT doc_id, p,
         list_transform(p, lambda e: CASE WHEN json_type(e, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                                          THEN json_extract_string(e, '$.name') END) AS names,
         list_transform(p, lambda e: CAST(json_extract(e, '$.splits') AS VARCHAR)) AS splits,
         flatten(list_transform(p, lambda e: CASE WHEN json_type(e, '$.splits') = 'ARRAY'
                                    THEN list_transform(json_extract(e, '$.splits[*]'), lambda s: CAST(s AS VARCHAR))
                                    ELSE CAST([] AS VARCHAR[]) END)) AS all_splits
  FROM d)
SELECT doc_id, p AS all_particpants_json_string_array, names AS all_names_string_array,
       names AS all_names_string_array_using_json_extract_scalar, splits AS all_splits_array_by_player,
       splits AS all_splits_array_by_player_same_as_json_extract, all_splits,
       all_splits AS all_splits_same_as_json_extract_array
FROM x
