-- One row per session id.
SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id, fullVisitorId, visitId,
       CAST(count(*) AS BIGINT) AS hits, CAST(count(*) FILTER (WHERE type = 'PAGE') AS BIGINT) AS page_hits,
       CAST(count(DISTINCT productSKU) AS BIGINT) AS skus, bool_or(eCommerceAction_type = '6') AS purchased,
       max(totalTransactionRevenue) AS revenue, CAST(count(DISTINCT date) AS BIGINT) AS dates
FROM all_sessions_raw WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL
GROUP BY fullVisitorId, visitId
