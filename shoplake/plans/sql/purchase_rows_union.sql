-- Purchased lines of hits and of transactions in one shape.
SELECT 'sessions' AS source, transactionId, date, productSKU, productQuantity, productRevenue
FROM all_sessions_raw WHERE eCommerceAction_type = '6' AND transactionId IS NOT NULL
UNION ALL
SELECT 'transactions', hits_transaction_transactionId, date, hits_product_productSKU, hits_product_productQuantity,
       hits_product_productRevenue
FROM rev_transactions
