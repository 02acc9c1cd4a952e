-- Valid race documents in the nested shape; splits written as numbers or numeric strings become doubles.
WITH d AS (
  SELECT doc_id, json_transform(json, '{"race": "VARCHAR",
                                        "participants": [{"name": "VARCHAR", "splits": ["VARCHAR"]}]}') AS r
  FROM race_json WHERE json_valid(json) AND json_type(json) = 'OBJECT')
SELECT doc_id, r.race AS race,
       list_transform(r.participants, lambda p: CASE WHEN p IS NOT NULL THEN struct_pack(
         name := p.name, splits := list_transform(p.splits, lambda s: TRY_CAST(s AS DOUBLE))) END) AS participants
FROM d
