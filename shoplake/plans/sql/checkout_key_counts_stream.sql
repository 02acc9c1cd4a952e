-- Per key: messages, files, first and last publish time.
WITH m AS (SELECT file_name, line_number, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS payload, publish_time FROM checkout_lines)
SELECT split_part(payload, ',', 1) AS key, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files, min(publish_time) AS first_publish,
       max(publish_time) AS last_publish
FROM m WHERE line_number <> 0 AND payload <> '' GROUP BY 1
