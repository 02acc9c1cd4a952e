-- Checkout revenue in US dollars per 5-second publish-time window.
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
    AND TRY_CAST(v[4] AS DECIMAL(12, 2)) IS NOT NULL),
held AS (
  SELECT currency, rate_day, arg_max(usd_micros, published_at) AS usd_micros
  FROM exchange_rates WHERE usd_micros IS NOT NULL GROUP BY currency, rate_day),
converted AS (
  SELECT to_timestamp(floor(epoch_us(g.publish_time) / 5000000) * 5) AS window_start,
         CASE WHEN g.currency = 'USD' THEN 1000000 ELSE (
             SELECT arg_max(r.usd_micros, r.rate_day) FROM held r
             WHERE r.currency = g.currency AND r.rate_day <= CAST(timezone('UTC', g.publish_time) AS DATE)) END AS usd_micros,
         CAST(quantity AS DECIMAL(20, 0)) * unit_price AS amount
  FROM g)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS lines,
       count(*) - count(usd_micros) AS unconverted_lines,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(20, 2)) * CAST(usd_micros * CAST(0.000001 AS DECIMAL(6, 6)) AS DECIMAL(13, 6))), 0)
            AS DECIMAL(38, 8)) AS revenue_usd
FROM converted GROUP BY window_start
