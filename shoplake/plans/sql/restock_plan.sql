-- Days that each product's stock lasts at its mean daily sales, and whether to reorder.
WITH catalogue AS (
  SELECT *, row_number() OVER (PARTITION BY SKU ORDER BY name NULLS FIRST, orderedQuantiy NULLS FIRST, stockLevel NULLS FIRST,
    restockingLeadTime NULLS FIRST, sentimentScore NULLS FIRST, sentimentMagnitude NULLS FIRST) AS rn FROM products),
sales AS (SELECT hits_product_productSKU AS SKU, sum(hits_product_productQuantity) AS sold
          FROM (SELECT DISTINCT * FROM rev_transactions) GROUP BY 1),
days AS (SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM rev_transactions WHERE regexp_full_match(date, '[0-9]{8}')),
rated AS (
  SELECT SKU, name, stockLevel, restockingLeadTime, CAST(coalesce(sold, 0) AS BIGINT) AS units,
         coalesce(sold, 0)::DOUBLE / (SELECT max(day) - min(day) + 1 FROM days) AS daily_units
  FROM catalogue LEFT JOIN sales USING (SKU) WHERE rn = 1)
SELECT *, CASE WHEN units <> 0 THEN stockLevel / daily_units END AS days_left,
       CASE WHEN units <> 0 THEN stockLevel / daily_units END < restockingLeadTime AS reorder
FROM rated
