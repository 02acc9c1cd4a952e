-- Per SKU: sessions viewing it, sessions buying it, and the share of viewers who bought.
WITH s AS (
  SELECT productSKU, bool_or(eCommerceAction_type = '2') AS viewed, bool_or(eCommerceAction_type = '6') AS bought
  FROM all_sessions_raw WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND productSKU IS NOT NULL
  GROUP BY productSKU, fullVisitorId, visitId)
SELECT productSKU, CAST(count(*) FILTER (WHERE viewed) AS BIGINT) AS view_sessions,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS purchase_sessions,
       CAST(count(*) FILTER (WHERE viewed AND bought) AS BIGINT) AS viewed_and_bought,
       CASE WHEN count(*) FILTER (WHERE viewed) > 0
            THEN count(*) FILTER (WHERE viewed AND bought) / count(*) FILTER (WHERE viewed) END AS view_to_purchase
FROM s GROUP BY productSKU
