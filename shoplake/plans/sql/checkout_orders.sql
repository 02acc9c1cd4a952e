-- Whole orders per key: value lists of all windows joined, each file line once.
WITH m AS (SELECT DISTINCT file_name, line_number, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload, publish_time FROM checkout_lines),
v AS (SELECT floor(epoch_us(publish_time) / 5000000) AS win, publish_time,
             split_part(payload, ',', 1) AS key,
             list_concat(string_split(payload, ',')[2:],
                         [strftime(timezone('UTC', publish_time), '%Y-%m-%dT%H:%M:%S.%fZ')]) AS value
      FROM m WHERE line_number <> 0 AND payload <> '')
SELECT key, count(DISTINCT win) AS windows, list(value ORDER BY win, value) AS order_lines,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM v GROUP BY key
