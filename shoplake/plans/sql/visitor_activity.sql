-- Per visitor: first and last day, sessions, hits, purchases.
SELECT fullVisitorId, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT visitId) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT CASE WHEN eCommerceAction_type = '6' THEN transactionId END) AS BIGINT) AS purchases
FROM all_sessions_raw GROUP BY fullVisitorId
