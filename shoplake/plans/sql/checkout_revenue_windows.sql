-- Typed checkout lines per currency and 5-second publish-time window: lines, units, revenue, checkouts.
WITH m AS (
  SELECT DISTINCT file_name, line_number, publish_time,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload
  FROM checkout_lines WHERE line_number <> 0),
f AS (
  SELECT file_name, line_number, publish_time, payload,
         regexp_full_match(payload || ',', '(("([^"]|"")*"|[^,"]*),)*') AS well_formed,
         list_transform(regexp_extract_all(payload || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda v: CASE WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS v
  FROM m WHERE payload <> ''),
g AS (
  SELECT publish_time, v[1] AS checkout_id, CAST(v[3] AS BIGINT) AS quantity,
         CAST(v[4] AS DECIMAL(12, 2)) AS unit_price, v[5] AS currency
  FROM f
  WHERE well_formed AND len(v) = 7 AND regexp_full_match(v[3], '[+-]?[0-9]+')
    AND regexp_full_match(v[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(v[3] AS BIGINT) IS NOT NULL
    AND TRY_CAST(v[4] AS DECIMAL(12, 2)) IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(publish_time) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(publish_time) / 5000000) * 5) + INTERVAL 5 SECOND AS window_end,
       currency, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(20, 0)) * unit_price) AS DECIMAL(24, 2)) AS revenue,
       CAST(count(DISTINCT checkout_id) AS BIGINT) AS checkouts
FROM g GROUP BY 1, 2, currency
