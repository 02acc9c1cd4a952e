-- Countries ranked by PAGE hits, most first, ties by country.
SELECT CAST(row_number() OVER (ORDER BY hits DESC, country) AS INT) AS position, country, hits
FROM (SELECT country, CAST(count(*) AS BIGINT) AS hits FROM all_sessions_raw
      WHERE type = 'PAGE' AND country IS NOT NULL GROUP BY country)
