-- Per day and channel over distinct deliveries: transactions, revenue, refunds.
SELECT date, channelGrouping, CAST(count(DISTINCT hits_transaction_transactionId) AS BIGINT) AS transactions,
       CAST(coalesce(sum(hits_product_productRevenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(hits_product_productRefundAmount), 0) AS BIGINT) AS refunds
FROM (SELECT DISTINCT * FROM rev_transactions) GROUP BY date, channelGrouping
