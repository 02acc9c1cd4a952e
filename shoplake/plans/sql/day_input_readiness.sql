-- Row counts of both upstream tables on the latest day they share.
WITH d AS (SELECT max(date) AS day FROM (SELECT date FROM all_sessions_raw INTERSECT SELECT date FROM rev_transactions)
           WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)
SELECT 'all_sessions_raw' AS table_name, d.day, CAST(count(h.date) AS BIGINT) AS row_count, count(h.date) > 0 AS ready
FROM d LEFT JOIN all_sessions_raw h ON h.date = d.day GROUP BY d.day
UNION ALL
SELECT 'rev_transactions', d.day, CAST(count(t.date) AS BIGINT), count(t.date) > 0
FROM d LEFT JOIN rev_transactions t ON t.date = d.day GROUP BY d.day
