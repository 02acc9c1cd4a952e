-- Checkout data lines read as one CSV record each; good records have 7 fields, a whole quantity and a decimal price.
WITH m AS (
  SELECT file_name, line_number, publish_time,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload
  FROM checkout_lines WHERE line_number <> 0),
f AS (
  SELECT file_name, line_number, publish_time, payload,
         regexp_full_match(payload || ',', '(("([^"]|"")*"|[^,"]*),)*') AS well_formed,
         list_transform(regexp_extract_all(payload || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda v: CASE WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS v
  FROM m WHERE payload <> '')
SELECT file_name, line_number, publish_time, v[1] AS checkout_id, v[2] AS sku, CAST(v[3] AS BIGINT) AS quantity,
       CAST(v[4] AS DECIMAL(12, 2)) AS unit_price, v[5] AS currency, v[6] AS product_name
FROM f
WHERE well_formed AND len(v) = 7 AND regexp_full_match(v[3], '[+-]?[0-9]+')
  AND regexp_full_match(v[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(v[3] AS BIGINT) IS NOT NULL
  AND TRY_CAST(v[4] AS DECIMAL(12, 2)) IS NOT NULL
