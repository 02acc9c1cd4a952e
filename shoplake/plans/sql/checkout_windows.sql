-- Values per key and 5-second publish-time window, sorted.
WITH m AS (SELECT file_name, line_number, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload, publish_time FROM checkout_lines),
v AS (SELECT to_timestamp(floor(epoch_us(publish_time) / 5000000) * 5) AS window_start,
             split_part(payload, ',', 1) AS key,
             list_concat(string_split(payload, ',')[2:],
                         [strftime(timezone('UTC', publish_time), '%Y-%m-%dT%H:%M:%S.%fZ')]) AS value
      FROM m WHERE line_number <> 0 AND payload <> '')
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, key, list(value ORDER BY value) AS values
FROM v GROUP BY window_start, key
