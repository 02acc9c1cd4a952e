-- Every day between the first and last parseable hit date, with hit counts.
WITH d AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, CAST(count(*) AS BIGINT) AS hits FROM all_sessions_raw
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT g.day, coalesce(d.hits, 0) AS hits FROM g LEFT JOIN d ON d.day = g.day
