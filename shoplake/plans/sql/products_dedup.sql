-- One catalogue row per SKU, the first by the fixed order, with the SKU's row count.
SELECT SKU, name, orderedQuantiy, stockLevel, restockingLeadTime, sentimentScore, sentimentMagnitude, copies
FROM (SELECT *, row_number() OVER (PARTITION BY SKU ORDER BY name NULLS FIRST, orderedQuantiy NULLS FIRST, stockLevel NULLS FIRST, restockingLeadTime NULLS FIRST, sentimentScore NULLS FIRST, sentimentMagnitude NULLS FIRST) AS rn,
             CAST(count(*) OVER (PARTITION BY SKU) AS BIGINT) AS copies FROM products)
WHERE rn = 1
