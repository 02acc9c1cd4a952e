-- One message per file line.
WITH m AS (SELECT file_name, line_number, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload, publish_time FROM checkout_lines)
SELECT DISTINCT file_name, line_number, payload, publish_time FROM m WHERE line_number <> 0 AND payload <> ''
