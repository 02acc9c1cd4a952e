-- Exact distinct visitors, sessions and hits per day and country.
SELECT date, country, CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors,
       CAST(count(DISTINCT fullVisitorId || '-' || CAST(visitId AS VARCHAR)) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS hits
FROM all_sessions_raw GROUP BY date, country
