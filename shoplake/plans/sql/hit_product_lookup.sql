-- Every hit once, with the first catalogue row of its SKU (NULL matches NULL).
WITH p1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SKU ORDER BY name NULLS FIRST, orderedQuantiy NULLS FIRST, stockLevel NULLS FIRST, restockingLeadTime NULLS FIRST, sentimentScore NULLS FIRST, sentimentMagnitude NULLS FIRST) AS rn FROM products) WHERE rn = 1)
SELECT h.fullVisitorId, h.visitId, h.time, h.type, h.productSKU, p1.rn IS NOT NULL AS matched,
       p1.name, p1.stockLevel, p1.sentimentScore
FROM all_sessions_raw h LEFT JOIN p1 ON h.productSKU IS NOT DISTINCT FROM p1.SKU
