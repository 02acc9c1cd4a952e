-- Purchases credited to the visitor's latest session, up to the purchase, that isn't direct.
WITH sessions AS (
    SELECT fullVisitorId, visitId, arg_min(channelGrouping, (time, channelGrouping)) AS channel,
           coalesce(bool_or(eCommerceAction_type = '6' AND transactionId IS NOT NULL), false) AS purchase,
           max(totalTransactionRevenue) AS revenue
    FROM all_sessions_raw WHERE visitId IS NOT NULL GROUP BY ALL)
SELECT p.fullVisitorId, p.visitId, any_value(p.channel) AS channel, coalesce(max(s.visitId), p.visitId) AS credited_visitId,
       coalesce(arg_max(s.channel, s.visitId), any_value(p.channel)) AS credited_channel, any_value(p.revenue) AS revenue
FROM sessions p
LEFT JOIN sessions s ON s.fullVisitorId = p.fullVisitorId AND s.visitId <= p.visitId AND s.channel <> 'Direct'
WHERE p.purchase
GROUP BY p.fullVisitorId, p.visitId
