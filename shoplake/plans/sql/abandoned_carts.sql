-- Cart additions after the SKU's last removal, in sessions without a purchase.
WITH hits AS (SELECT DISTINCT * FROM all_sessions_raw WHERE visitId IS NOT NULL)
SELECT a.fullVisitorId, a.visitId, a.productSKU, max(a.time) AS last_added,
       CAST(coalesce(sum(a.productQuantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(a.productQuantity * a.productPrice), 0) AS BIGINT) AS amount
FROM hits a
WHERE a.eCommerceAction_type = '3' AND a.productSKU IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hits r WHERE r.fullVisitorId = a.fullVisitorId AND r.visitId = a.visitId
                  AND r.eCommerceAction_type = '4' AND r.productSKU = a.productSKU AND r.time >= a.time)
  AND NOT EXISTS (SELECT 1 FROM hits p WHERE p.fullVisitorId = a.fullVisitorId AND p.visitId = a.visitId
                  AND p.eCommerceAction_type = '6')
GROUP BY a.fullVisitorId, a.visitId, a.productSKU
