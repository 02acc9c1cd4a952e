-- Every data line as a message with key and ISO-8601 UTC publish time.
WITH m AS (SELECT file_name, line_number, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload, publish_time FROM checkout_lines)
SELECT file_name, line_number, encode(payload) AS data, split_part(payload, ',', 1) AS PK,
       strftime(timezone('UTC', publish_time), '%Y-%m-%dT%H:%M:%S.%fZ') AS ts, publish_time
FROM m WHERE line_number <> 0 AND payload <> ''
