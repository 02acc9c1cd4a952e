-- One row per transaction id over distinct deliveries.
SELECT hits_transaction_transactionId AS transactionId, min(date) AS date, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(hits_product_productQuantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(hits_product_productRevenue), 0) AS BIGINT) AS product_revenue,
       max(hits_transaction_transactionRevenue) AS recorded_revenue,
       CAST(count(DISTINCT hits_product_productSKU) AS BIGINT) AS skus
FROM (SELECT DISTINCT * FROM rev_transactions) GROUP BY hits_transaction_transactionId
