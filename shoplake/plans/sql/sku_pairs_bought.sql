-- Pairs of SKUs in one transaction, with their lift.
WITH baskets AS (
    SELECT DISTINCT hits_transaction_transactionId AS basket, hits_product_productSKU AS sku
    FROM rev_transactions WHERE hits_transaction_transactionId IS NOT NULL AND hits_product_productSKU IS NOT NULL),
sizes AS (SELECT sku, count(*) AS n FROM baskets GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS together, any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT basket) FROM baskets) / (any_value(x.n) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.sku < b.sku
JOIN sizes x ON x.sku = a.sku JOIN sizes y ON y.sku = b.sku
GROUP BY a.sku, b.sku
