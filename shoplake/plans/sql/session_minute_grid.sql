-- Minute offsets each session spans, and the minutes with hits.
SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id,
       CASE WHEN max(floor(time / 60000.0)) >= 0
            THEN range(0, CAST(max(floor(time / 60000.0)) AS BIGINT) + 1) ELSE CAST([] AS BIGINT[]) END AS minute_slots,
       list_sort(list(DISTINCT CAST(floor(time / 60000.0) AS BIGINT))) AS active_minutes
FROM all_sessions_raw WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND time IS NOT NULL
GROUP BY fullVisitorId, visitId
