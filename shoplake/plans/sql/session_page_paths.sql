-- Page paths of each session's PAGE hits by time, ties by path with NULL first.
SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id, fullVisitorId, visitId,
       list(pagePathLevel1 ORDER BY time, pagePathLevel1 NULLS FIRST) AS paths, CAST(count(*) AS INT) AS hit_count
FROM all_sessions_raw WHERE type = 'PAGE' AND fullVisitorId IS NOT NULL AND visitId IS NOT NULL
GROUP BY fullVisitorId, visitId
